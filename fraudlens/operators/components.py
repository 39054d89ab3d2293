"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.sources.shared import Rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: of one type) with its smallest reachable node.

    Returns ``node``, ``root`` for each node that has an edge to another one;
    repeated edges, loops and NULL ends change nothing, and no edges give no rows.
    Alternates two steps until nothing changes: tie each node's larger neighbours
    to its smallest neighbour, then tie its smaller neighbours to the smallest.
    The number of rounds grows with the logarithm of the longest chain.

    One node may have a large share of all edges. Smallest neighbours are
    therefore written before edges are joined with them: both sides of the join
    then come straight from a table, and Spark can split the node's edges.
    """
    rounds = Rounds(edges.sparkSession, "components")
    ends = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    current = rounds.store("edges", ends.where("a < b").distinct())
    before = None
    while (now := _signature(current)) != before:
        before = now
        both = current.union(current.select("b", "a"))
        least = rounds.store("least", both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        large = rounds.store("large", both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct())
        least = rounds.store("least", large.groupBy("b").agg(F.min("a").alias("m")))
        small = large.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).where("a < b")
        current = rounds.store("edges", small.union(least.select(F.col("m").alias("a"), "b")).distinct())
    nodes = current.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.union(current.select("a", "a").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
