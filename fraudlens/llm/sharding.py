"""Shuffle rows uniformly into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first: the
matrix of these counts follows the multivariate hypergeometric distribution that
a uniform shuffle of all rows would give, with the partitions' and the shards'
sizes as its margins. Every partition then permutes its rows and deals them out
by its row of the matrix, the rows are exchanged, and every shard permutes what
it received. No row waits for another one's draw, so nothing is sorted or
gathered to find a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.llm.permutation import permuted

SHARDS = 16
_LARGE = 10**9  # numpy draws from smaller populations only


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int, large: int = _LARGE) -> int:
    """How many of ``sample`` draws without replacement are good.

    From a large population the value is found by inverting the distribution
    over twelve standard deviations on either side of its mode.
    """
    total = good + bad
    if total < large or not good or not bad:
        return int(rng.hypergeometric(good, bad, sample)) if good and bad else sample * (good > 0)
    mode = (sample + 1) * (good + 1) // (total + 2)
    reach = int(12 * (sample * (good / total) * (bad / total) * ((total - sample) / (total - 1))) ** 0.5) + 8
    first, last = max(0, sample - bad, mode - reach), min(good, sample, mode + reach)
    k = np.arange(first, last, dtype=float)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(upto, rng.random() * upto[-1], "right"))


def sent_counts(partition: int, rows: np.ndarray, room: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of the communication matrix, and the sum of the rows before it.

    The partitions are halved again and again. Each time the shards' places are
    split between the halves by a draw seeded with the halves' ends, so every task
    finds the same matrix without seeing more of it than its own row.
    """
    first, last, before, room = 0, len(rows), np.zeros_like(room), room.copy()
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        need, rest = int(rows[first:middle].sum()), int(room.sum())
        taken = np.zeros_like(room)
        for i, places in enumerate(room.tolist()):
            taken[i] = hypergeometric(rng, places, rest - places, need)
            need, rest = need - int(taken[i]), rest - places
        if partition < middle:
            last, room = middle, taken
        else:
            first, before, room = middle, before + taken, room - taken
    return room, before


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot``: a uniformly random order of all rows, cut into shards.

    Shard sizes differ by one row at most, slots count from 0 in each shard, and
    rows come back ordered by both. Equal and NULL rows are placed like any
    others. Columns of these names are replaced. A rerun on the same files and
    settings gives the same places.
    """
    rest = [c for c in df.columns if c not in ("shard", "slot")]
    place = next(f"_place{i}" for i in range(len(rest) + 1) if f"_place{i}" not in rest)
    held = stored(df.select(*rest, F.monotonically_increasing_id().alias(place)), "rows")
    partition = F.shiftright(place, 33)
    counts = sorted(tuple(r) for r in held.groupBy(partition).count().collect())  # one row for each input partition
    rows = np.array([n for _, n in counts], np.int64)
    number = {p: i for i, (p, _) in enumerate(counts)}
    total = int(rows.sum())
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            at = b[place].to_numpy()
            shard, slot = np.zeros(len(b), np.int32), np.zeros(len(b), np.int64)
            for p in np.unique(at >> 33).tolist():
                i = number[p]
                if i not in matrix:
                    matrix[i] = sent_counts(i, rows, sizes, seed)
                sent, before = matrix[i]
                here = np.flatnonzero(at >> 33 == p)
                turn = permuted(at[here] & ((1 << 33) - 1), int(rows[i]), seed, 1, i)
                to = np.searchsorted(np.cumsum(sent), turn, "right")
                shard[here], slot[here] = to, before[to] + turn - (np.cumsum(sent) - sent)[to]
            for s in np.unique(shard).tolist():
                here = shard == s
                slot[here] = permuted(slot[here], int(sizes[s]), seed, 2, s)
            yield b.drop(columns=place).assign(shard=shard, slot=slot)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*rest).schema)
    placed = held.mapInPandas(deal, f"{schema}, shard int, slot long")
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shuffle_into_shards(docs).withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
