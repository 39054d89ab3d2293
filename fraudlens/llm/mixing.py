"""Mix documents so that each source contributes a target number of words.

Documents get rates: how often each is taken on average. Of all rates that meet
the targets, entropy balancing chooses those closest to taking every word equally
often; they are exponentials of a sum of multipliers, one for each constraint a
document falls under. The multipliers solve a convex dual problem by Newton's
method, whose sums run over the data in Spark. Rates are then rounded to whole
copies, with one part copy for each source that brings it to its target exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored, word_count

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # words taken for each word there is
MOST = 2.0  # times that a source or a document is taken at most
_BUCKETS = 4096


def mixture_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, NULL last, share ``share`` times all words by
    weight. A source stops at ``most`` times its size; the others share the rest.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    rest, left = share * sum(sizes.values()), set(order)
    while left:
        each = rest / sum(weight[s] for s in left)
        full = {s for s in left if each * weight[s] > most * sizes[s]}
        for s in full or left:
            targets[s] = most * sizes[s] if full else each * weight[s]
        rest -= sum(targets[s] for s in full)
        left = left - full if full else set()
    return targets


def balanced_rates(cells: DataFrame, size: str, constraints: dict[str, dict], tolerance: float = 1e-9, rounds: int = 60) -> dict[str, dict]:
    """Multipliers that make the rates meet all targets.

    ``constraints`` maps a column of ``cells`` to the target of each of its
    values; ``size`` names the column of words. The rate of a row is the
    exponential of the sum of its values' multipliers. Each round adds up words
    taken, and words under two constraints at once, where the rows are. Values
    with a target of 0 have the multiplier minus infinity. Targets that no rates
    can meet raise ValueError.
    """
    keys = [(c, v) for c, targets in constraints.items() for v, t in targets.items() if t > 0]
    number = {k: i for i, k in enumerate(keys)}
    aim = np.array([constraints[c][v] for c, v in keys])
    multiplier = np.zeros(len(keys))
    columns = list(constraints)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(keys), len(keys)))
        for b in batches:
            for *values, words in b[[*columns, size]].itertuples(index=False):
                at = [number.get((c, None if pd.isna(v) else v), -1) for c, v in zip(columns, values)]
                if min(at) >= 0:
                    total[np.ix_(at, at)] += words * np.exp(multiplier[at].sum())
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "words": total[i, j]})

    for _ in range(rounds if keys else 0):
        curve = np.zeros((len(keys), len(keys)))
        for r in cells.mapInPandas(sums, "i int, j int, words double").groupBy("i", "j").agg(F.sum("words").alias("words")).collect():
            curve[r["i"], r["j"]] = r["words"]
        taken = curve.diagonal()
        if np.all(np.abs(taken - aim) <= tolerance * aim):
            break
        # Constraints on several columns repeat each other's total; least squares takes the shortest step.
        multiplier = multiplier + np.clip(np.linalg.lstsq(curve, aim - taken, rcond=1e-12)[0], -1, 1)
    else:
        if keys:
            raise ValueError("no rates meet these targets")
    return {c: {v: float(multiplier[number[c, v]]) if t > 0 else -np.inf for v, t in targets.items()} for c, targets in constraints.items()}


def mixture_plan(docs: DataFrame, most: float = MOST) -> DataFrame:
    """How each source is taken, a row for each.

    ``source``, ``source_size`` and ``target`` in words, ``copies`` of every
    document, and the documents taken once more: those whose ``draw`` (a hash of
    the row) is below ``upto``, and ``part`` words of the one that has it.
    ``docs`` has ``source``, ``size`` and ``draw``.
    """
    cells = stored(docs.groupBy("source").agg(F.sum("size").alias("size")), "sources")
    sizes = {r["source"]: r["size"] for r in cells.collect()}  # the mixture has a weight for each source, so they are few
    targets = mixture_targets(sizes, most=most)
    multipliers = balanced_rates(cells, "size", {"source": targets})["source"]
    rows = []
    for s, target in targets.items():
        rate = min(most, float(np.round(np.exp(multipliers[s]), 9)))
        copies = int(rate)
        rows.append((s, sizes[s], float(target), copies, max(0, int(round(target)) - copies * sizes[s]) if rate > copies else 0))
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, copies int, more long")
    # The draw at which the words taken once more reach their number: first the bucket of draws, then the row in it.
    bucket = F.shiftright("draw", 63 - _BUCKETS.bit_length() + 1)
    open_plan = plan.where("more > 0").select("source", "more")
    per_bucket = docs.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    reached = _same_source(per_bucket.withColumn("before", upto), open_plan).where("before <= more and more < before + size").select("source", "bucket", "more", "before")
    rows_there = _same_source(docs.withColumn("bucket", bucket), reached.withColumnRenamed("bucket", "last")).where("bucket = last")
    grouped = rows_there.groupBy("source", "draw", "more", "before").agg(F.sum("size").alias("size"))
    ahead = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size")
    last = grouped.withColumn("ahead", ahead).where("ahead <= more and more < ahead + size").select("source", F.col("draw").alias("upto"), (F.col("more") - F.col("ahead")).alias("part"))
    return stored(_same_source(plan, last, "left"), "plan")


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where NULL is a source like others."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def _draw() -> Column:
    """A 63-bit hash of id and text, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 1)


def _drawn(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw().alias("draw"))


def mixture(docs: DataFrame) -> DataFrame:
    """Words taken from each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    One row for each input row. Texts without words, NULL ones too, have size 0.
    Rows alike in id and text are taken alike.
    """
    sized = stored(_drawn(docs), "sizes")
    once_more = F.when(F.expr("draw < upto"), F.col("size")).when(F.expr("draw = upto"), F.least("size", "part")).otherwise(0)
    taken = F.col("copies") * F.col("size") + once_more
    return _same_source(sized, mixture_plan(sized)).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with all its columns.

    A part copy is rounded to a whole one or none.
    """
    plan = mixture_plan(stored(_drawn(docs), "sizes"))
    # The row travels as one value, so its columns may have any names.
    marked = docs.select("source", word_count(F.col("text")).alias("size"), _draw().alias("draw"), F.struct("*").alias("row"))
    once_more = F.expr("case when draw < upto or (draw = upto and 2 * part >= size) then 1 else 0 end")
    times = F.col("copies") + once_more
    taken = _same_source(marked, plan.select("source", "copies", "upto", "part")).where(times > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by source."""
    return mixture(read_table(spark, folder, "documents"))
