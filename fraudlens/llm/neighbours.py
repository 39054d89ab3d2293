"""Approximate nearest neighbours by multi-probe hashing with Gaussian (2-stable) projections.

Each table cuts a few random projections of every vector into slots; the slots of
all its projections name a bucket. A query visits its own bucket and then those
next to it, in the order of the estimated chance to hold a near vector: the less
a projection has to move to reach the other slot, the sooner. It goes on until it
has met enough vectors, so queries in sparse regions visit more buckets. Candidates
of all tables are merged and ranked by exact inner products.

Inner products are turned into distances first: vectors get one more component
that brings all of them to the same length, queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.llm.vectors import Blocks, best_in_block, common_size, matrix, search_blocks, usable_vectors, without_copies

TABLES = 2
SLOTS = 4  # per projection; the outer two have no end
SAMPLE_ROWS = 4096  # vectors that slot widths and the number of probes are fitted on
RECALL = 0.97  # aimed at on the sample; neighbours among all vectors are nearer and easier to find


@dataclass
class HashTable:
    """One table: projections, their slot borders, and the moves a query may make."""

    directions: np.ndarray
    borders: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def buckets(self, projected: np.ndarray) -> np.ndarray:
        slots = (projected[:, :, None] >= self.borders.T[None]).sum(axis=2)
        return slots @ SLOTS ** np.arange(slots.shape[1])

    def probes(self, projected: np.ndarray) -> np.ndarray:
        """All buckets for each query, likeliest first.

        A bucket's score is the sum over projections of the squared distance to
        its slot; with Gaussian projections it orders buckets by their chance.
        """
        edges = np.vstack([np.full(len(self.borders.T), -np.inf), self.borders, np.full(len(self.borders.T), np.inf)])
        below = np.maximum(edges[:-1].T[None] - projected[:, :, None], 0)
        above = np.maximum(projected[:, :, None] - edges[1:].T[None], 0)
        cost = (below + above) ** 2
        every = np.array(list(product(range(SLOTS), repeat=projected.shape[1])))[:, ::-1]
        total = sum(cost[:, j, every[:, j]] for j in range(projected.shape[1]))
        return np.argsort(total, axis=1, kind="stable")


@dataclass
class ProbedIndex:
    length: float
    tables: list[HashTable]
    number: int  # of buckets that a query visits in each table, at least

    def stretched(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def visited(self, queries: np.ndarray, held: np.ndarray, least: int) -> list[np.ndarray]:
        """The cells that each query visits: ``number`` buckets of each table, or as many more
        as it takes until those of one table hold ``least`` vectors.

        ``held`` has the distinct vectors of each cell, table by table. Tables share
        their vectors, so counts of different tables are not added up.
        """
        flat = np.column_stack([queries, np.zeros(len(queries))])
        per_table = len(held) // len(self.tables)
        orders = [i * per_table + t.probes(t.project(flat)) for i, t in enumerate(self.tables)]
        short = np.min([(np.cumsum(held[o], axis=1) < least).sum(axis=1) for o in orders], axis=0)
        return [np.concatenate([o[row, :n] for o in orders]) for row, n in enumerate(np.maximum(self.number, short + 1))]


def fit_index(sample: np.ndarray, length: float, rows: int, neighbours: int, seed: int = 7) -> ProbedIndex:
    """Fit slot borders, and the fewest probes that find ``RECALL`` of the sample's neighbours.

    The number of projections grows with the number of rows, up to 4096 buckets.
    """
    rng = np.random.default_rng(seed)
    projections = int(np.clip(np.ceil(np.log(max(rows, 1) / 64) / np.log(SLOTS)), 2, 6))
    index = ProbedIndex(length, [], SLOTS**projections)
    data = index.stretched(sample)
    for _ in range(TABLES):
        directions = rng.standard_normal((data.shape[1], projections))
        borders = np.quantile(data @ directions, np.arange(1, SLOTS) / SLOTS, axis=0)
        index.tables.append(HashTable(directions, borders))
    asked = sample[: min(256, len(sample))]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(neighbours, max(1, len(sample) - 1))]
    flat = np.column_stack([asked, np.zeros(len(asked))])
    turn = np.full(near.shape, index.number)
    for t in index.tables:
        order = np.argsort(t.probes(t.project(flat)), axis=1)
        turn = np.minimum(turn, np.take_along_axis(order, t.buckets(t.project(data))[near], axis=1))
    index.number = int(min(index.number, np.quantile(turn, RECALL) + 1))
    return index


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    inner product; ties go to smaller ids and a query never finds its own id. Fewer
    rows come back only if there are fewer candidates in all. Vectors that are
    NULL, zero, not finite or of another length than most take no part; rows that
    repeat an id count once.
    """
    data, asked = usable_vectors(vectors, id_col, vector_col, zero=False), usable_vectors(queries, id_col, vector_col, zero=False)
    size = common_size(data)
    data, asked = data.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows, length = data.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"])
    index = fit_index(sample, length, rows, k, seed)
    per_table = SLOTS ** index.tables[0].directions.shape[1]
    kind = data.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                flat = index.stretched(matrix(b["vector"]))
                for i, t in enumerate(index.tables):
                    yield b.assign(cell=i * per_table + t.buckets(t.project(flat)))

    placed = stored(data.mapInPandas(place, f"vec_id long, vector {kind}, cell long"), "buckets")
    counts, distinct = np.zeros((2, TABLES * per_table), np.int64)
    copies = placed.groupBy("cell", "vec_id").count()
    for r in copies.groupBy("cell").agg(F.sum("count").alias("rows"), F.count("*").alias("ids")).collect():  # at most 4096 for each table
        counts[r["cell"]], distinct[r["cell"]] = r["rows"], r["ids"]
    blocks = Blocks(counts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(block=blocks.of_rows(b["cell"].to_numpy(), b["vec_id"].to_numpy()))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), 512):
                out, part = [], b[["vec_id", "vector"]].iloc[start : start + 512]
                # One more than asked for, as a query may meet itself.
                for (own, vector), cells in zip(part.itertuples(index=False), index.visited(matrix(part["vector"]), distinct, k + 1)):
                    filled = np.sort(cells[counts[cells] > 0])
                    for block in blocks.of_cells(filled):
                        here = filled[(blocks.first[filled] <= block) & (block < blocks.first[filled] + blocks.parts[filled])]
                        out.append((block, own, vector, here.astype(np.int32)))
                yield pd.DataFrame(out, columns=["block", "vec_id", "vector", "cells"])

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            cells = block["cell"].to_numpy()
            order = np.lexsort((block["vec_id"], cells))
            ids, data = block["vec_id"].to_numpy()[order], matrix(block["vector"])[order]
            names, place = np.unique(cells[order], return_inverse=True)
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                scores = matrix(part["vector"]) @ data.T
                for own, visited, score in zip(part["vec_id"], part["cells"], scores):
                    here = np.isin(names, visited)[place]
                    one, _, exact = without_copies(ids[here], ids[here], score[here])
                    found, exact = best_in_block(one, exact, own, k)
                    out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    routed = placed.mapInPandas(deal, f"vec_id long, vector {kind}, cell long, block long")
    sent = asked.dropDuplicates(["vec_id"]).mapInPandas(send, f"block long, vec_id long, vector {asked.schema['vector'].dataType.simpleString()}, cells array<int>")
    return search_blocks(routed, sent, search, k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
