"""Compresses vectors to one short code for each of their parts, with codebooks fitted to all rows.

Each part of a vector gets the nearest of a codebook's entries. The entries move
only a little from one round to the next, so most parts keep theirs. Adaptive bounds
show which: with each part are kept its nearest entry, the ``b`` next ones with a lower
bound on the distance to each, in order, and one outer bound for all others. When the
entries have moved, the bounds shrink by as much. A part whose distance to its own entry
is below all bounds is done. For the rest, distances are whole numbers and are
compared exactly: first with the entries kept, then, if the outer bound does not
rule them out, with all. How many kept entries came into question in one round decides
how many the next one keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table
from fraudlens.llm.vectors import common_size, matrix, usable_vectors
from fraudlens.sources.shared import Rounds

PARTS = 16
ENTRIES = 64
ROUNDS = 2
KEPT = 4  # entries kept with each part at first, besides its own
LARGEST = 2**28  # components are whole numbers up to this size
_ROWS = 4096  # rows compared with a codebook at a time


def whole_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Components as whole 256ths, rounded down: rows, parts, positions."""
    whole = np.clip(np.floor(matrix(vectors) * 256), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(whole), parts, -1)


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to its own candidates: rows, candidates."""
    return ((rows[:, None] - entries) ** 2).sum(axis=2)


def keep_nearest(square: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From distances to all entries: the nearest entries in order, ties to lower indexes, and bounds.

    There is a bound for each entry but the first, and one for all that are not kept.
    """
    order = np.argsort(square, axis=1, kind="stable")[:, : kept + 2]
    far = np.sqrt(np.take_along_axis(square, order, 1)[:, 1:].astype(float))
    far = np.hstack([far, np.full((len(far), kept + 1 - far.shape[1]), np.inf)])
    near = np.hstack([order, np.repeat(order[:, :1], kept + 2 - order.shape[1], axis=1)])[:, : kept + 1]
    return near, far[:, :kept], far[:, kept]


class Nearest:
    """For each row of one part: its entry and the next ones, a bound for each of these, and an outer bound."""

    def __init__(self, near: np.ndarray, bounds: np.ndarray, outer: np.ndarray):
        self.near, self.bounds, self.outer = near, bounds, outer

    @classmethod
    def among_all(cls, rows: np.ndarray, book: np.ndarray, kept: int) -> tuple[Nearest, np.ndarray]:
        """Compare rows with all entries. Also returns the squared distances to the nearest."""
        found = []
        for start in range(0, max(1, len(rows)), _ROWS):
            square = distances(rows[start : start + _ROWS], book[None])
            found.append((*keep_nearest(square, kept), square.min(axis=1)))
        near, bounds, outer, square = (np.concatenate(x) for x in zip(*found))
        return cls(near, bounds, outer), square

    def reassign(self, rows: np.ndarray, book: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Assign the rows again after the entries have ``moved``; returns the squared distances."""
        near, bounds = self.near, np.maximum(0, self.bounds - moved[self.near[:, 1:]])
        outer = np.maximum(0, self.outer - moved.max())
        square = distances(rows, book[near[:, :1]])[:, 0]
        # Bounds are rounded; some slack sends close calls to the exact comparison.
        reach = np.sqrt(square.astype(float)) * (1 + 1e-6) + 1e-6
        asked = (bounds <= reach[:, None]).sum(axis=1)
        some = np.flatnonzero((asked > 0) & (outer > reach))
        exact = distances(rows[some], book[near[some]])
        order = np.lexsort((near[some], exact), axis=1)
        near[some], exact = np.take_along_axis(near[some], order, 1), np.take_along_axis(exact, order, 1)
        square[some], bounds[some] = exact[:, 0], np.sqrt(exact[:, 1:].astype(float))
        self.bounds, self.outer = bounds, outer

        kept, every = bounds.shape[1], np.flatnonzero(outer <= reach)
        if len(every) > len(rows) / 10 and kept < len(book) - 1:  # too few kept to be of use
            whole, square = self.among_all(rows, book, min(2 * kept, len(book) - 1))
            self.near, self.bounds, self.outer = whole.near, whole.bounds, whole.outer
            return square
        whole, square[every] = self.among_all(rows[every], book, kept)
        near[every], bounds[every], outer[every] = whole.near, whole.bounds, whole.outer
        self._keep(max(1, int(np.quantile(asked, 0.99))) if len(asked) else kept)
        return square

    def _keep(self, kept: int) -> None:
        """Keep fewer entries; the outer bound then covers those let go."""
        if kept < self.bounds.shape[1]:
            self.outer = np.minimum(self.outer, self.bounds[:, kept:].min(axis=1))
            self.near, self.bounds = self.near[:, : kept + 1], self.bounds[:, :kept]

    def packed(self) -> list[bytes]:
        """A row's entries and bounds as bytes. Bounds are rounded down, so they stay bounds."""
        low = np.nextafter(np.column_stack([self.outer, self.bounds]).astype(np.float32), np.float32(-np.inf))
        return [n + b for n, b in zip(map(bytes, self.near.astype(np.uint8)), (r.tobytes() for r in low))]

    @classmethod
    def unpacked(cls, rows: pd.Series) -> Nearest:
        width = len(rows.iloc[0]) // 5  # a byte for each entry and four for each bound
        data = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
        low = data[:, width:].copy().view(np.float32).astype(float)
        return cls(data[:, :width].astype(np.int64), low[:, 1:], low[:, 0])


def _assignment(books: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A step that assigns all parts: anew, or from the state that the last step left if entries have ``moved``."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b):
                continue
            rows = whole_parts(b["vector"], len(books))
            codes, error, state = np.zeros(rows.shape[:2], np.uint8), np.zeros(len(rows), np.int64), []
            # Rows that earlier steps handled together keep equally many entries.
            widths = None if moved is None else b["state"].map(lambda s: tuple(map(len, s)))
            groups = [np.arange(len(b))] if moved is None else [np.flatnonzero(widths == w) for w in widths.unique()]
            packed = np.empty((len(b), len(books)), object)
            for group in groups:
                for p, book in enumerate(books):
                    own = rows[group, p]
                    if moved is None:
                        nearest, square = Nearest.among_all(own, book, min(KEPT, len(book) - 1))
                    else:
                        nearest = Nearest.unpacked(pd.Series([b["state"].iat[i][p] for i in group]))
                        square = nearest.reassign(own, book, moved[p])
                    codes[group, p], packed[group, p] = nearest.near[:, 0], nearest.packed()
                    error[group] += square
            yield b[["vec_id", "label", "vector"]].assign(codes=[c.tobytes() for c in codes], error=error, state=list(map(list, packed)))

    return assign


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The rounded-down mean of the parts at each entry; entries without parts stay."""
    parts, entries, positions = books.shape
    names = [f"s{i}" for i in range(positions)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                rows, codes = whole_parts(b["vector"], parts), np.frombuffer(b"".join(b["codes"]), np.uint8).reshape(len(b), parts)
                at = codes + np.arange(parts) * entries
                sums = np.zeros((parts * entries, positions), np.int64)
                np.add.at(sums, at, rows)
                yield pd.DataFrame(sums, columns=names).assign(at=np.arange(len(sums)), n=np.bincount(at.ravel(), minlength=len(sums)))

    columns = ", ".join(f"{n} long" for n in [*names, "at", "n"])
    totals = assigned.select("vector", "codes").mapInPandas(add, columns).groupBy("at").agg(*[F.sum(n).alias(n) for n in [*names, "n"]])
    new = books.reshape(-1, positions).copy()
    for r in totals.where("n > 0").collect():  # one row for each entry at most
        new[r["at"]] = [r[n] // r["n"] for n in names]
    return new.reshape(books.shape)


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for each vector.

    Components count as whole 256ths, rounded down, up to ``LARGEST``. Codebooks start as
    the parts of the vectors with the smallest ids (of equal ids, the smaller
    vector first). ``rounds`` times every part is assigned to the nearest entry, ties to the
    lower index, and each entry becomes the rounded-down mean of its parts; unused
    ones stay. Parts are then assigned once more. ``code`` has two hex digits for each
    part; ``error`` is the sum of the squared distances, ``label_error`` that of all rows
    with the same label, NULL labels together.

    Rows that are NULL in id or vector, not finite, or of another length than most are
    left out. Repeated rows stay, and no rows give no rows. The length must be a
    multiple of ``parts``.
    """
    rows = usable_vectors(vectors, id_col, vector_col, label=F.col(label_col).cast("long"))
    size = common_size(rows)
    if not size:
        schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], schema)
    if size % parts or not 0 < entries <= 256:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts with {entries} entries each")
    rows = rows.where(F.size("vector") == size)
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").toPandas()
    books = whole_parts(first["vector"], parts).transpose(1, 0, 2)  # parts, entries, positions

    kind = rows.schema["vector"].dataType.simpleString()
    result = f"vec_id long, label long, vector {kind}, codes binary, error long, state array<binary>"
    tables, moved, current = Rounds(vectors.sparkSession, "llm", "vector-codes"), None, rows
    for _ in range(rounds):
        current = tables.store("state", current.mapInPandas(_assignment(books, moved), result))
        new = _means(current, books)
        moved, books = np.sqrt(((new - books) ** 2).sum(axis=2).astype(float)), new
    current = tables.store("state", current.mapInPandas(_assignment(books, moved), result).select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"))
    text = ",".join(map(str, books.ravel().tolist()))
    sums = current.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = current.alias("r").join(sums.alias("s"), F.col("r.label").eqNullSafe(F.col("s.label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as sixteen one-byte codes, with its error."""
    return vector_codes(read_table(spark, folder, "embeddings"))
