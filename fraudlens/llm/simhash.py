"""Near-duplicate documents by SimHash fingerprints and an index of their neighbours.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked, and linked documents form one group. Fingerprints are looked up in an
index rather than compared with each other: within each 16-bit segment every
value at most one bit away is enumerated, and two fingerprints meet under a key
exactly if they differ in at most two bits. The key keeps the other three
segments as they are, so a key has at most 65 fingerprints however many near
copies a document has. This takes the place of multi-index hashing, which has a
table for each segment: keys of one segment alone would gather every near copy of
a popular document and compare all their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.operators.components import connected_components

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
MAX_DISTANCE = 2
SHINGLE_WORDS = 3
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    A-Z are lower-cased, words are parted by ASCII white space, and every run of
    ``words`` words votes with the bits of its XXH64; a bit is set if more than
    half of the votes set it. A shorter text votes as a whole; one without words
    gets 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    digest, votes, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(found) - words + 1)
    hashes = np.fromiter((digest(b" ".join(r), 42) for r in runs), np.uint64, total)
    for i in range(0, total, _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def _index_keys(fp: Column) -> Column:
    """The fingerprint, and within each segment every value one bit away."""
    near = []
    for segment in range(SEGMENTS):
        for bit in range(SEGMENT_BITS):
            mask = 1 << (segment * SEGMENT_BITS + bit)
            near.append(fp.bitwiseXOR(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    return F.array(fp, *near)


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """Group distinct fingerprints (column ``fp``) linked by at most two differing bits.

    Returns ``node`` and ``root`` for those that have a link.
    """
    keyed = fingerprints.select("fp", F.explode(_index_keys(F.col("fp"))).alias("key"))
    least = F.min("fp").over(Window.partitionBy("key"))
    links = keyed.select(least.alias("a"), F.col("fp").alias("b")).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    )
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fp`` (signed long) and ``component_id``, the smallest
    id in the group, a row for each input row. NULL and blank texts have
    fingerprint 0 and are linked with each other like any equal texts. Rows with
    a NULL id are grouped too but never name a group that has another id.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col)).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = fingerprint_groups(first.select("fp"))
    named = linked.join(first, linked["node"] == first["fp"]).select("node", "root", "first_id")
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(roots, "root").select(F.col("node").alias("fp"), "component_id")
    alone = first.join(named, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(stored(alone, "groups"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every document that has a near copy with a smaller ``doc_id``.

    Different texts that share an id are documents of their own; repeated rows and
    near copies under one id stay once. Rows without an id cannot be told apart and
    all stay.
    """
    row = next(f"_row{i}" for i in range(len(docs.columns) + 1) if f"_row{i}" not in docs.columns)
    rows = docs.withColumn(row, F.xxhash64("text"))
    named = rows.where("doc_id is not null").select(F.struct("doc_id", row).alias("doc_id"), "text")
    copies = near_duplicate_groups(named).where("doc_id <> component_id").select("doc_id.*").distinct()
    rest = rows.join(copies, ["doc_id", row], "left_anti").select(*rows.columns)
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.col(row))
    return rest.withColumn(row, nameless).dropDuplicates(["doc_id", row]).drop(row)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
