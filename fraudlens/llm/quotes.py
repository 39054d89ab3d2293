"""Link quoting messages to what they quote, and order conversations by replies.

Lines that begin with ``>`` quote, one level for each mark. Passages of every
level are normalised and hashed, whole and in parts, and joined to the messages
that wrote them. A message replies to the author of what it quotes at the first
level that has a known one; quotes are then removed, and each message gets the
conversation it belongs to and its depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import stored

LINK_WORDS, LINK_CHARS = 3, 24  # a part of a message with fewer of both, such as a greeting, links nothing
_MARKS = re.compile(r"(?:[ \t]?>)*")
_LEAD_IN = re.compile(r"^.{0,200}\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$")


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """The passages of a text in order, each with its quote level (0: the author's own).

    A lead-in such as "... wrote:" right before a quote belongs to the quote and is left out.
    """
    found: list[tuple[int, list[str]]] = []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)[0]
        level, rest = marks.count(">"), line[len(marks) :] if ">" in marks else line
        if not found or found[-1][0] != level:
            if found and level > found[-1][0] and _LEAD_IN.match(found[-1][1][-1]):
                found[-1][1].pop()
            found.append((level, []))
        found[-1][1].append(rest.removeprefix(" ") if level else rest)
    return [(level, "\n".join(lines).strip("\n")) for level, lines in found if any(x.strip() for x in lines)]


def passage_hash(passage: str) -> int:
    """A hash that is the same for re-wrapped, re-spaced or re-cased text."""
    return xxhash.xxh64_intdigest(" ".join(passage.casefold().split())) - (1 << 63)


def part_hashes(passage: str, whole: bool = True) -> dict[int, int]:
    """Hashes of a passage, of its paragraphs (parted by blank lines) and of its lines, with their lengths.

    Short parts are left out, but for a short passage that is a ``whole`` of its own.
    """
    parts = {" ".join(p.split()) for p in [passage, *re.split(r"\n\s*\n", passage), *passage.split("\n")]}
    long = {p for p in parts if len(p) >= LINK_CHARS or p.count(" ") >= LINK_WORDS - 1}
    own = {" ".join(passage.split())} - {""} if whole else set()
    return {passage_hash(p): len(p) for p in long | own}


def linked_messages(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, in reply order.

    ``messages`` has ``thread`` (where quotes are looked up), ``turn`` (its order
    there), ``role`` and ``text``. Returns these, with the text's quotes removed,
    and ``parent`` (the turn replied to), ``root`` (the first turn of the
    conversation) and ``depth``. Sorted by thread, root and turn, every message
    comes after the one it replies to.

    A quote may be a whole message or some of its paragraphs or lines; each of these
    belongs to the first message of its thread that wrote it. The message replied to is
    that of the longest part found, at the lowest level at which any is; of equally long
    ones the latest. Short parts, such as a greeting, count only if they are all that a message
    says and all that is quoted. Quotes
    of later or unknown messages link nothing. Rows without thread or turn stay,
    unlinked; rows that repeat both count as one message.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own, wrote, quoted = [], [], []
            for text in b["text"]:
                passages = quote_levels(text)
                plain = [p for level, p in passages if level == 0]
                own.append(None if text is None else "\n".join(plain).strip("\n"))
                wrote.append(sorted(set(part_hashes(own[-1] or "")).union(*(part_hashes(p, whole=False) for p in plain))))
                lowest = {h: (level, size) for level, p in sorted(passages, reverse=True) if level for h, size in part_hashes(p).items()}
                quoted.append([{"hash": h, "level": level, "size": size} for h, (level, size) in lowest.items()])
            yield b.assign(text=own, wrote=wrote, quoted=quoted)

    kinds = {f.name: f.dataType.simpleString() for f in messages.schema}
    head = f"thread {kinds['thread']}, turn long, role string, text string"
    rows = messages.select("thread", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    parsed = stored(rows.mapInPandas(parse, f"{head}, wrote array<long>, quoted array<struct<hash:long,level:int,size:int>>"), "messages")
    named = parsed.where("thread is not null and turn is not null")
    first = named.select("thread", "turn", F.explode("wrote").alias("hash")).groupBy("thread", "hash").agg(F.min("turn").alias("source"))
    asked = named.select("thread", "turn", F.inline("quoted"))
    nearest = F.max(F.struct(-F.col("level"), "size", "source"))["source"]
    found = asked.join(first, ["thread", "hash"]).where("source < turn").groupBy("thread", "turn").agg(nearest.alias("parent"))
    links = stored(named.select("thread", "turn").distinct().join(found, ["thread", "turn"], "left"), "links")
    return parsed.join(_conversations(links), ["thread", "turn"], "left").select("thread", "turn", "role", "text", "parent", F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"))


def _conversations(links: DataFrame) -> DataFrame:
    """Root and depth of each message. Every round doubles how far a message sees up its replies."""
    current = links.select("thread", "turn", "parent", F.coalesce("parent", "turn").alias("root"), F.expr("if(parent is null, 0, 1)").alias("depth"))
    while True:
        up = current.select("thread", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        step = current.join(up, ["thread", "root"]).select("thread", "turn", "parent", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved"))
        step = stored(step, "conversations")
        current = step.drop("moved")
        if step.where("moved").isEmpty():
            return current
