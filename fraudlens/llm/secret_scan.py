"""Find and mask secrets in documents.

Each rule is a regular expression. A trigram index narrows the texts that a rule
can match, and the expression itself runs on those candidates only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table
from fraudlens.llm.trigrams import TrigramIndex, trigram_query


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its pattern, and the least length of a group of the match."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    any_case: bool = False


# Spans are listed in this order of kinds where they start together.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
# A key is a run of headers (Proc-Type: ...) and base64 text, up to its END line if there is one. Lines may be
# indented, quoted or have their breaks written as \n; a last short piece is part of the key before an END line, or
# if its line has no other words.
_GAP = r"""(?:\\++[nrt]?+|[\s"'`,>#|*+])"""
_KEY_TEXT = (
    rf"(?:{_GAP}*+[A-Z][A-Za-z]*-[A-Za-z-]+:[^\n\\]*+)*+(?:{_GAP}*+[A-Za-z0-9+/]{{16,}}+)*+"
    rf"(?:(?:{_GAP}*+[A-Za-z0-9+/]++)?={{0,2}}{_GAP}*+-----END [A-Z ]{{0,20}}PRIVATE KEY-----"
    rf"|(?:(?<=[A-Za-z0-9+/]{{16}})\x20[A-Za-z0-9+/]+|(?!\s*+\n\s*+\n){_GAP}*+[A-Za-z0-9+/]+(?==*[^\S\n]*(?:[\n\\\"']|$)))?={{0,2}})"
)
# Published formats of common credentials.
FORMAT_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_KEY_TEXT})"),
    Rule("url_login", r"://[A-Za-z0-9._-]{1,64}:[^\s:/@]{3,256}@"),
)
RULES = BASE_RULES + FORMAT_RULES
MASK = "[redacted]"

Span = tuple[int, int, int]


def span_finder(rules: tuple[Rule, ...] = RULES) -> Callable[[pa.Array], list[list[Span]]]:
    """A function from a text array to the spans (start, rule number, end) of each row.

    Starts and ends count code points, the end exclusive. Per rule the matches
    are leftmost and do not overlap; those shorter than the rule asks are dropped.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    # A run of few characters is found faster with its least length in the pattern; the matches are the same.
    exact = [
        re.compile(r.pattern[:-1] + f"{{{r.min_length},}}" if re.fullmatch(r"\[[^]]+\]\+", r.pattern) else r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))
        for r in rules
    ]
    index = TrigramIndex(queries)

    def find(texts: pa.Array) -> list[list[Span]]:
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        postings = index.postings(texts)
        for number, (rule, query, pattern) in enumerate(zip(rules, queries, exact)):
            for row in index.candidates(query, postings, len(texts)):
                for m in pattern.finditer(texts[int(row)].as_py() or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                        found[row].append((m.start(), number, m.end()))
        return [sorted(spans) for spans in found]

    return find


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each document: ``doc_id`` and ``spans``, an array of kind, start and end.

    One row for each input row; NULL and empty texts have no spans. Other columns
    are not read, so their names cannot clash.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = span_finder(rules)
        for batch in batches:
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in row] for row in find(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return rows.mapInArrow(scan, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret of a text by ``[redacted]``; all rows and columns stay.

    Overlapping spans are masked together. Texts without secrets are unchanged.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = span_finder(rules)
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            column = batch.column(at)
            spans = find(column)
            if any(spans):
                masked = [_masked(column[i].as_py(), s) if s else column[i].as_py() for i, s in enumerate(spans)]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(masked, column.type))
            yield batch

    return docs.mapInArrow(scan, docs.schema)


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    counts = [_count(spans, r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(spans).alias("spans")
    )
