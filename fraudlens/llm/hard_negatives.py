"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors lie in R-trees packed by sort-tile-recursive: rows are sorted and cut along
one coordinate after the other until each tile fills a leaf, and a box around each
node gives an interval for every coordinate. An anchor's inner products with
all rows of a node therefore lie in an interval too. Nodes wait in a queue, the one with the
highest possible score first, and are left out if their interval misses every score
window, or if it ends strictly below the worst of the k rows found.

Tiles of the whole table, cut along two coordinates, are the blocks that tasks search.
Every anchor visits every block, in groups of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.llm.vectors import BLOCK_ROWS, Blocks, common_size, matrix, usable_vectors, without_copies

SAMPLE_ROWS = 16_384  # vectors that the tiles are cut by
TILES = 1024  # at most; larger tiles are split by id
GROUP_ROWS = 4096  # anchors that visit a block together
LEAF_ROWS = 128
FANOUT = 8
_LONG = np.iinfo(np.int64)


def whole_256ths(vectors: pd.Series) -> np.ndarray:
    """Components as whole numbers of 256ths, rounded down."""
    return np.floor(matrix(vectors) * 256)


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long count as the last long."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if largest < 2**53:
        return (rows @ query).astype(np.int64)
    if largest < 2**62:
        return rows.astype(np.int64) @ query.astype(np.int64)
    numbers = [int(v) for v in query]
    exact = (sum(int(x) * v for x, v in zip(row, numbers)) for row in rows)
    return np.array([min(max(p, _LONG.min), _LONG.max) for p in exact], np.int64)


def tiles(rows: np.ndarray, order: np.ndarray, axes: np.ndarray, size: int) -> list[np.ndarray]:
    """``order`` cut into tiles of about ``size`` rows by sort-tile-recursive along ``axes``."""
    parts = -(-len(order) // size)
    if parts <= 1:
        return [order]
    slabs = parts if len(axes) == 1 else round(parts ** (1 / len(axes)) + 0.5)
    cut = np.array_split(order[np.argsort(rows[order, axes[0]], kind="stable")], slabs)
    return cut if len(axes) == 1 else [t for slab in cut for t in tiles(rows, slab, axes[1:], size)]


class RTree:
    """Rows in leaves, and boxes around the nodes of each level, the root last."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.leaves = tiles(rows, np.arange(len(rows)), np.argsort(-rows.var(axis=0), kind="stable")[:3], LEAF_ROWS)
        self.low = [np.array([rows[t].min(axis=0) for t in self.leaves])]
        self.high = [np.array([rows[t].max(axis=0) for t in self.leaves])]
        while len(self.low[-1]) > 1:
            starts = np.arange(0, len(self.low[-1]), FANOUT)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))

    def _scores(self, query: np.ndarray, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that rows of each node can have."""
        a, b = self.low[level][nodes] * query, self.high[level][nodes] * query
        slack = 1e-9 * (1 + np.maximum(np.abs(a), np.abs(b)).sum(axis=1))
        return np.minimum(a, b).sum(axis=1) - slack, np.maximum(a, b).sum(axis=1) + slack

    def best(self, query: np.ndarray, wanted: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``k`` best ``wanted`` rows in it, as score and id; ties go to smaller ids."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]

        def useful(lowest: float, highest: float) -> bool:
            return any(
                lowest <= high and highest >= low and (len(rows) < k or highest >= rows[-1][0])
                for (low, high), rows in zip(windows, found)
            )

        queue = [(-np.inf, len(self.low) - 1, 0, -np.inf)]
        while queue:
            highest, level, node, lowest = heapq.heappop(queue)
            if not useful(lowest, -highest):
                continue
            if level:
                first = node * FANOUT
                lows, highs = self._scores(query, level - 1, slice(first, first + FANOUT))
                for i, (low, high) in enumerate(zip(lows.tolist(), highs.tolist())):
                    if useful(low, high):
                        heapq.heappush(queue, (-high, level - 1, first + i, low))
                continue
            leaf = self.leaves[node]
            leaf = leaf[wanted[leaf]]
            scores = inner_products(self.rows[leaf], query)
            for w, (low, high) in enumerate(windows):
                least = found[w][-1][0] if len(found[w]) == k else low
                inside = np.flatnonzero((scores >= max(low, least)) & (scores <= high))
                if len(inside):
                    new = zip(scores[inside].tolist(), ids[leaf[inside]].tolist())
                    found[w] = sorted([*found[w], *new], key=lambda r: (-r[0], r[1]))[:k]
        return found


def _place(sample: np.ndarray, count: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives rows one of about ``count`` tiles, cut along the two widest coordinates."""
    one, two = np.argsort(-sample.var(axis=0), kind="stable")[[0, min(1, sample.shape[1] - 1)]]
    slabs = max(1, round(count**0.5))
    shares = np.arange(1, slabs) / slabs
    first = np.quantile(sample[:, one], shares) if slabs > 1 else np.array([])
    at = np.searchsorted(first, sample[:, one], side="right")
    second = [np.quantile(own if len(own) else sample[:, two], shares) if slabs > 1 else first for own in (sample[at == i, two] for i in range(slabs))]

    def place(rows: np.ndarray) -> np.ndarray:
        slab = np.searchsorted(first, rows[:, one], side="right")
        tile = np.zeros(len(rows), np.int64)
        for i in np.unique(slab):
            tile[slab == i] = np.searchsorted(second[i], rows[slab == i, two], side="right")
        return slab * slabs + tile

    return place


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below it.

    Scores are inner products of the components as whole 256ths. A negative scores at most
    as high as the positive and at least ``least_percent`` of it. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties go to smaller ids; no row is its own positive; where fewer rows fit, all are
    returned. Rows with a NULL label or id, or with a vector that is NULL, not finite or
    of another length than most take no part; rows that repeat an id count once.
    Other columns are not read, and no rows give no rows.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

    def usable(df: DataFrame) -> DataFrame:
        return usable_vectors(df, id_col, vector_col, label=F.col(label_col).cast("long")).where("label IS NOT NULL")

    data = usable(vectors)
    size = common_size(data)
    if not size:
        return spark.createDataFrame([], schema)
    data = data.where(F.size("vector") == size)
    asked = stored(usable(anchors).where(F.size("vector") == size).dropDuplicates(["vec_id"]), "anchors")
    kind = data.schema["vector"].dataType.simpleString()
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    place = _place(matrix(sample["vector"]), min(TILES, -(-data.count() // BLOCK_ROWS)))

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(cell=place(matrix(b["vector"])))

    placed = stored(data.mapInPandas(tile, f"vec_id long, label long, vector {kind}, cell long"), "tiles")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # TILES at most
    blocks = Blocks(np.array([sizes.get(c, 0) for c in range(max(sizes) + 1)], np.int64))
    used = np.array(sorted(sizes), np.int64)
    groups = max(1, -(-asked.count() // GROUP_ROWS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(block=blocks.of_rows(b["cell"].to_numpy(), b["vec_id"].to_numpy()))[["vec_id", "label", "vector", "block"]]

    routed = placed.mapInPandas(deal, f"vec_id long, label long, vector {kind}, block long")
    routed = routed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    visits = F.explode(F.lit(blocks.of_cells(used).tolist()).cast("array<long>")).alias("block")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part")

    def visit(queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], result: str) -> DataFrame:
        sent = queries.select("*", visits, part)
        return routed.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInPandas(search, result)

    def searched(block: pd.DataFrame, group: pd.DataFrame, same_label: bool, k: int) -> Iterator[tuple]:
        if not len(block) or not len(group):
            return
        ids, rows, labels = without_copies(block["vec_id"].to_numpy(), whole_256ths(block["vector"]), block["label"].to_numpy())
        tree = RTree(rows)
        windows = group["windows"] if "windows" in group else [None] * len(group)
        for anchor, label, query, own in zip(group["vec_id"], group["label"], whole_256ths(group["vector"]), windows):
            wanted = ((labels == label) == same_label) & (ids != anchor)
            limits = [(_LONG.min, _LONG.max)] if own is None else [(-(-least_percent * int(w["score"]) // 100), int(w["score"])) for w in own]
            for w, best in enumerate(tree.best(query, wanted, ids, limits, k)):
                for score, found in best:
                    yield (anchor, found, score) if own is None else (anchor, own[w]["id"], found, own[w]["score"], score)

    def same(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(searched(block, group, True, positives)), columns=["anchor_id", "id", "score"])

    def other(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.DataFrame(list(searched(block, group, False, negatives)), columns=columns)

    near = visit(asked, same, "anchor_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("windows"))
    with_windows = stored(asked.join(near, asked["vec_id"] == near["anchor_id"]).select("vec_id", "label", "vector", "windows"), "positives")
    found = visit(with_windows, other, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one, as noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
