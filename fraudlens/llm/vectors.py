"""Shared parts of the vector searches: valid rows, balanced blocks, merged results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import stored

BLOCK_ROWS = 16_384  # vectors that one task searches at a time
QUERY_ROWS = 4_096  # queries, on average, that it has at a time


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, zero: bool = True, **more: Column) -> DataFrame:
    """``vec_id`` and ``vector``, and ``more`` columns, without rows that can't be compared.

    Left out are NULL ids, NULL and empty vectors, vectors with NULL, infinite or NaN
    components and, unless ``zero``, vectors of zeros. Float components stay
    floats; others become doubles.
    """
    kind = df.schema[vector_col].dataType.simpleString()
    vector = F.col(vector_col) if kind == "array<float>" else F.col(vector_col).cast("array<double>")
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), *[c.alias(n) for n, c in more.items()])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def common_size(vectors: DataFrame) -> int:
    """The number of components that most vectors have (0 without vectors); others can't be compared."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sizes["size"] if sizes else 0


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float) if len(vectors) else np.zeros((0, 0))


class Blocks:
    """Cells of an index, spread over blocks of about equally many rows.

    ``counts`` has the rows of each cell. Small neighbouring cells share a block;
    a large cell, such as one with very many equal vectors, has several, and its
    rows are dealt among them by id. Every cell has at least one block.
    """

    def __init__(self, counts: np.ndarray, rows: int = BLOCK_ROWS):
        ahead = np.concatenate([[0], np.cumsum(np.minimum(counts, rows))])
        self.parts = np.maximum(1, -(-counts // rows)).astype(np.int64)
        shared = ahead[:-1] // rows
        large = self.parts > 1
        self.first = shared.copy()
        self.first[large] = (shared.max(initial=0) + 1) + np.concatenate([[0], np.cumsum(self.parts[large])[:-1]]) if large.any() else 0
        self.total = int((self.first + self.parts).max(initial=1))

    def of_rows(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The block of each row."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[cells] + (mixed % self.parts[cells].astype(np.uint64)).astype(np.int64)

    def of_cells(self, cells: np.ndarray) -> np.ndarray:
        """All blocks that hold rows of the given cells."""
        more = [np.arange(self.first[c], self.first[c] + self.parts[c]) for c in cells[self.parts[cells] > 1]]
        return np.unique(np.concatenate([self.first[cells], *more]))


def best_in_block(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of one query's candidates, its own id left out, ties to smaller ids."""
    keep = np.flatnonzero(ids != own)
    if len(keep) > k:
        worst = np.partition(scores[keep], len(keep) - k)[len(keep) - k]
        keep = keep[scores[keep] >= worst]
    keep = keep[np.lexsort((ids[keep], -scores[keep]))][:k]
    return ids[keep], scores[keep]


def without_copies(ids: np.ndarray, vectors: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row for each id. Rows that repeat an id are taken as copies."""
    first = np.unique(ids, return_index=True)[1]
    return (ids, vectors, *more) if len(first) == len(ids) else tuple(x[first] for x in (ids, vectors, *more))


def search_blocks(data: DataFrame, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], k: int, score: str = "double") -> DataFrame:
    """Run ``search`` on each ``block`` of data with the queries sent there, and merge the results.

    ``search`` returns ``query_id``, ``vec_id``, ``score`` with at most ``k`` rows
    for each query, scores of the type ``score``. The merged result has the ``k``
    best per query with ``rank`` from 1; a candidate found in several blocks counts once.

    A block that many queries visit is searched in several tasks, each with a part
    of the queries, so no task holds more the more queries there are.
    """
    queries = stored(queries, "visits")
    parts = stored(queries.groupBy("block").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts")), "visited")
    data = data.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    queries = queries.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    found = data.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(search, f"query_id long, vec_id long, score {score}")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
