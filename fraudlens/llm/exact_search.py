"""Exact search for the largest inner products with cover trees over data and queries.

The upper level of the tree is one set of centres for all rows: every vector
belongs to its nearest centre, and each node keeps its covering radius. Data and
queries are indexed together, so a group of queries and a node of data can be
left out as a pair: no inner product between them exceeds

    <q, x> + |q| r_x + |x| r_q + r_q r_x

for centres q, x and radii r. A pair is pruned if that is less than the worst
k-th score that any query of the group has already. What remains is searched
block by block with a smaller cover tree over the rows of either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.llm.vectors import Blocks, common_size, matrix, search_blocks, usable_vectors, without_copies

CENTRES = 64
SAMPLE_ROWS = 4096  # vectors that centres and first scores are taken from
LEAF_ROWS = 256
FANOUT = 16
_NONE = np.iinfo(np.int64).max
_LARGEST = np.iinfo(np.int64).max  # scores of whole numbers end here and at its negative
_FREE = np.iinfo(np.int64).min  # no score


def spread_out(points: np.ndarray, number: int, radius: float = 0.0) -> np.ndarray:
    """Rows of up to ``number`` points, each farthest from those before, until all lie within ``radius``."""
    chosen = [0]
    far = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < number and far.max() > radius:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    square = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    at = square.argmin(axis=1)
    return at, np.linalg.norm(points - centres[at], axis=1)


@dataclass
class CoverTree:
    """A node: its centre, the radius that covers its rows, and its children (none for a leaf)."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[CoverTree] = field(default_factory=list)

    @classmethod
    def over(cls, points: np.ndarray, rows: np.ndarray) -> CoverTree:
        own = points[rows]
        node = cls(own[0], float(np.linalg.norm(own - own[0], axis=1).max()), rows)
        if len(rows) > LEAF_ROWS and 0 < node.radius < np.inf:
            chosen = own[spread_out(own, FANOUT, node.radius / 2)]
            at, _ = nearest(own, chosen)
            node.children = [cls.over(points, rows[at == i]) for i in np.unique(at)]
        return node


def _bound(a: CoverTree, b: CoverTree) -> float:
    return float(_most(a.centre @ b.centre, np.linalg.norm(a.centre), a.radius, np.linalg.norm(b.centre), b.radius))


def _most(product: np.ndarray, length: np.ndarray, radius: np.ndarray, other: np.ndarray, other_radius: np.ndarray) -> np.ndarray:
    """The bound for centres of the given inner product and lengths, with room for rounding; NaN where numbers are too large."""
    most = product + length * other_radius + other * radius + radius * other_radius
    return np.maximum(most + 1e-9 + 1e-12 * (length + radius) * (other + other_radius), -(2.0**63))


def whole_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exactly; those beyond a long become the largest one or its negative."""
    large = ~(np.outer(np.abs(a).max(axis=1), np.abs(b).max(axis=1)) * a.shape[1] < 2.0**53)
    scores = np.where(large, 0, a @ b.T).astype(np.int64)
    for i, j in np.argwhere(large):
        scores[i, j] = max(-_LARGEST, min(_LARGEST, sum(int(x) * int(y) for x, y in zip(a[i], b[j]))))
    return scores


def search_trees(ids: np.ndarray, data: np.ndarray, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best rows that score at least ``least``.

    Free places have the largest id. ``whole`` numbers have exact whole scores.
    """
    free = _FREE if whole else -np.inf
    best, found = np.full((len(own), k), free), np.full((len(own), k), _NONE)
    pairs = [(CoverTree.over(queries, np.arange(len(queries))), CoverTree.over(data, np.arange(len(data))))]
    while pairs:
        group, node = pairs.pop()
        worst = best[group.rows, -1]
        if _bound(group, node) < np.maximum(np.where(worst == free, -np.inf, worst), least[group.rows]).min():
            continue
        if not group.children and not node.children:
            q, x = group.rows, node.rows
            scores = whole_scores(queries[q], data[x]) if whole else queries[q] @ data[x].T
            scores[own[q][:, None] == ids[x]] = free
            scores = np.hstack([best[q], scores])
            names = np.hstack([found[q], np.broadcast_to(ids[x], (len(q), len(x)))])
            order = np.lexsort((names, ~scores if whole else -scores), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        elif node.children and (not group.children or node.radius >= group.radius):
            pairs += sorted(((group, c) for c in node.children), key=lambda p: _bound(*p))
        else:
            pairs += [(c, node) for c in group.children]
    found[best == free] = _NONE
    return found, best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int | None = None) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    smaller ids, a query never finds its own id, and queries with fewer candidates
    get them all. Vectors that are NULL, not finite or of another length than most
    take no part; rows that repeat an id count once.

    With a ``scale``, each component x counts as the whole number floor(scale * x),
    and scores are exact longs; a score beyond a long is the largest long or its negative.
    """
    score = "double" if scale is None else "long"

    def components(column: pd.Series) -> np.ndarray:
        rows = matrix(column)
        with np.errstate(over="ignore"):
            return rows if scale is None else np.nan_to_num(np.floor(rows * scale))

    data, asked = usable_vectors(vectors, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    size = common_size(data)
    if not size:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, score {score}")
    data, asked = data.where(F.size("vector") == size), asked.where(F.size("vector") == size).dropDuplicates(["vec_id"])
    picked = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    sample_ids, sample = without_copies(picked["vec_id"].to_numpy(), components(picked["vector"]))
    centres, longest = sample[spread_out(sample, CENTRES)], np.linalg.norm(sample, axis=1).max()
    kind = data.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                cell, far = nearest(components(b["vector"]), centres)
                yield b.assign(cell=cell, far=far)

    def first_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in place(batches):
            rows = components(b["vector"])
            scores = rows @ sample.T
            scores[b["vec_id"].to_numpy()[:, None] == sample_ids] = -np.inf
            if len(sample) > k:
                # Less what rounding may have added, and no more than a whole score can be.
                least = np.partition(scores, -k, axis=1)[:, -k] - 1e-12 * np.linalg.norm(rows, axis=1) * longest
                yield b.assign(least=np.where(np.isfinite(least), np.minimum(least, 2.0**62), -np.inf))
            else:
                yield b.assign(least=-np.inf)

    placed = stored(data.mapInPandas(place, f"vec_id long, vector {kind}, cell long, far double"), "nodes")
    asked = stored(asked.mapInPandas(first_scores, f"vec_id long, vector {kind}, cell long, far double, least double"), "queries")
    counts, radius, group_radius, worst = (np.zeros(len(centres)) for _ in range(4))
    worst += np.inf
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect():  # one row for each centre
        counts[r["cell"]], radius[r["cell"]] = r["n"], r["far"]
    for r in asked.groupBy("cell").agg(F.min("least").alias("least"), F.max("far").alias("far")).collect():
        worst[r["cell"]], group_radius[r["cell"]] = r["least"], r["far"]
    length = np.linalg.norm(centres, axis=1)
    most = _most(centres @ centres.T, length[:, None], group_radius[:, None], length, radius)
    open_pairs = ~(most < worst[:, None]) & (counts > 0)
    blocks = Blocks(counts.astype(np.int64))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(block=blocks.of_rows(b["cell"].to_numpy(), b["vec_id"].to_numpy()))[["vec_id", "vector", "block"]]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(block=[blocks.of_cells(np.flatnonzero(open_pairs[c])) for c in b["cell"]])[["vec_id", "vector", "least", "block"]]

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(group):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, rows = without_copies(block["vec_id"].to_numpy(), components(block["vector"]))
        own = group["vec_id"].to_numpy()
        found, best = search_trees(ids, rows, own, components(group["vector"]), group["least"].to_numpy(), k, scale is not None)
        out = pd.DataFrame({"query_id": np.repeat(own, k), "vec_id": found.ravel(), "score": best.ravel()})
        return out[out["vec_id"] != _NONE]

    routed = placed.select("vec_id", "vector", "cell").mapInPandas(deal, f"vec_id long, vector {kind}, block long")
    sent = asked.mapInPandas(send, f"vec_id long, vector {kind}, least double, block array<long>")
    return search_blocks(routed, sent.withColumn("block", F.explode("block")), search, k, score)


def quantised_embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, with components as whole 256ths."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5, scale=256)
