"""Counts the tokens of texts with a tokenizer compiled into a finite-state transducer.

A byte-pair vocabulary cuts each word in one way only, and the cut of a word
begins with the cut of all its beginnings up to some token. So the tokens of a
word can be counted from left to right, one byte at a time. What a state must know is
the last token at each place where a token still open may have begun; there are
finitely many such states. Each transition is annotated with the tokens that it
adds (fewer than none, where a longer token takes the place of several), and is
worked out when a text first needs it.

Words never cross from a character into following white space, so the transducer
is back in its start state there. A stretch of text is therefore summed up by what
precedes its first such place, the tokens up to its last one, and what follows.
These summaries compose in any grouping. Giant texts are cut into chunks
that are read in parallel; a scan over their summaries gives the whole count.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CHUNK_CHARS = 1_000_000  # texts with more bytes than this are cut into chunks of this many characters
_KEPT_WORDS = 300_000  # words that a worker remembers
_KEPT_STEPS = 600_000  # transitions that it keeps compiled
_NEVER = 1 << 40  # later than any merge
# Splits texts into words before byte pairs are merged, as the vocabulary was made for.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Summary(NamedTuple):
    """A stretch of text: what precedes its first border of words, tokens from there to the last one, the rest.

    Without a border, all of it is ``head`` and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """A byte-level vocabulary, as a transducer that counts tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._pairs = {a + b: (a, b) for a, b in reversed(merges)}
        self._built: tuple[dict, dict] = {}, {}
        self._tokens = {*self._pairs, *(bytes([b]) for b in range(256))}
        self._open = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._words = regex.compile(WORDS)
        self._first_border, self._last_border = (regex.compile(way + r"(?<=\S)(?=\s)") for way in ("", "(?r)"))
        self._known: dict[str, int] = {}
        self._reset()

    @classmethod
    def load(cls, content: bytes) -> TokenCounter:
        """From the compressed content of a tokenizer file."""
        return _counter(content)

    def _reset(self) -> None:
        start = ((b"", None, 0),)
        self._states, self._numbers, self._steps = [start], {start: 0}, [{}]
        self._compiled = 0

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether a word can have these two tokens in a row (None: begin with the second).

        Pairs are merged in the order of their ranks. The two stay apart unless, at
        some time, the parts on either side of the border make a pair that comes
        before the next merge of each of them; of equal pairs the left one comes first.
        """
        if before is None:
            return True
        ends, starts = iter(self._grown(before, 1)), iter(self._grown(token, 0))
        (left, left_merge), (right, right_merge) = next(ends), next(starts)
        while True:
            rank = self._ranks.get((left, right), _NEVER)
            if rank < left_merge and rank <= right_merge:
                return False
            if left_merge == right_merge == _NEVER:
                return True
            if left_merge <= right_merge:
                left, left_merge = next(ends)
            else:
                right, right_merge = next(starts)

    def _grown(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that hold the token's first (0) or last (1) byte as it is built, each with the rank that ends it."""
        found = self._built[side].get(token)
        if found is None:
            pair = self._pairs.get(token)
            if pair is None:
                found = [(token, _NEVER)]
            else:
                part = self._grown(pair[side], side)
                found = [*part[:-1], (part[-1][0], self._ranks[pair]), (token, _NEVER)]
            self._built[side][token] = found
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens added.

        A state lists the places where an open token may have begun, the first one
        first: the bytes since, the token that ends there, and the tokens since.
        """
        grown = [(since + bytes([byte]), before, count) for since, before, count in self._states[state]]
        last, added = next((s, 1 - n) for s, before, n in grown if s in self._tokens and self._follows(before, s))
        after = tuple((s, before, n + added) for s, before, n in grown if s in self._open) + ((b"", last, 0),)
        if after not in self._numbers:
            self._numbers[after] = len(self._states)
            self._states.append(after)
            self._steps.append({})
        step = self._steps[state][byte] = self._numbers[after], added
        self._compiled += 1
        return step

    def _word(self, word: str) -> int:
        if self._compiled > _KEPT_STEPS:
            self._reset()
        state = tokens = 0
        for byte in word.encode("utf-8", "replace"):
            step = self._steps[state].get(byte)
            state, added = step or self._compile(state, byte)
            tokens += added
        if len(word) <= 64:
            if len(self._known) >= _KEPT_WORDS:
                self._known.clear()
            self._known[word] = tokens
        return tokens

    def count(self, text: str) -> int:
        """The number of tokens. A special token's own text counts as that token."""
        pieces = self._special.split(text) if self._special else [text]
        total, known = len(pieces) - 1, self._known.get
        for piece in pieces:
            for word in self._words.findall(piece):
                total += known(word) or self._word(word)
        return total

    def summary(self, chunk: str) -> Summary:
        """Of a chunk of a text, whatever the text around it."""
        first = self._first_border.search(chunk)
        if first is None:
            return Summary(chunk, 0, None)
        last = self._last_border.search(chunk).start()
        return Summary(chunk[: first.start()], self.count(chunk[first.start() : last]), chunk[last:])

    def join(self, a: Summary, b: Summary) -> Summary:
        """The summary of two stretches in a row."""
        if a.tail is None:
            return Summary(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return Summary(a.head, a.tokens, a.tail + b.head)
        return Summary(a.head, a.tokens + self.count(a.tail + b.head) + b.tokens, b.tail)

    def total(self, whole: Summary) -> int:
        """The tokens of a whole text from its summary."""
        return self.count(whole.head) + whole.tokens + self.count(whole.tail or "")


@lru_cache(maxsize=1)  # a Python worker compiles the vocabulary once, not for each task
def _counter(content: bytes) -> TokenCounter:
    file = json.loads(zlib.decompress(content))
    letters = byte_letters()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
    merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
    return TokenCounter(merges, [t["content"] for t in file["added_tokens"]])


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer file, compressed to be sent to workers; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return zlib.compress(file.read())


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    NULL texts count as empty; an empty text has no tokens. Repeated rows and ids
    stay, no rows give no rows, and columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter.load(tokenizer)
        for texts in batches:
            yield texts.map(counter.count)

    giant = F.octet_length("text") > chunk_chars
    short = rows.where(~giant).select("doc_id", n_bytes, count("text").alias("n_tokens"))

    # Giant texts are known by their hash, so copies are counted once.
    giants = rows.where(giant).withColumn("hash", F.sha2("text", 256))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(chunk_chars))
    chunks = giants.select("hash", "text", F.explode(starts).alias("start")).select("hash", "start", F.expr(f"substring(text, start, {chunk_chars})").alias("chunk"))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter.load(tokenizer)
        for b in batches:
            parts = [counter.summary(chunk) for chunk in b["chunk"]]
            yield pd.concat([b[["hash", "start"]].reset_index(drop=True), pd.DataFrame(parts, columns=Summary._fields)], axis=1)

    def scan(parts: pd.DataFrame) -> pd.DataFrame:
        counter = TokenCounter.load(tokenizer)
        parts = parts.sort_values("start")
        whole = reduce(counter.join, [Summary(h, n, t) for h, n, t in zip(parts["head"], parts["tokens"], parts["tail"])])
        return pd.DataFrame({"hash": parts["hash"].iloc[:1], "n_tokens": counter.total(whole)})

    spread = chunks.repartition("hash", "start").dropDuplicates(["hash", "start"])
    summaries = spread.mapInPandas(summarise, "hash string, start int, head string, tokens long, tail string")
    totals = summaries.groupBy("hash").applyInPandas(scan, "hash string, n_tokens long")
    long = giants.select("doc_id", n_bytes, "hash").join(totals, "hash").select("doc_id", "n_bytes", "n_tokens")
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document."""
    return token_counts(read_table(spark, folder, "documents"), read_tokenizer())
