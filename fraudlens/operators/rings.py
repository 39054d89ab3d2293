"""Customers connected through shared devices: rings and suspicion scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.components import connected_components
from fraudlens.sources.shared import Rounds, stored

PART_USERS = 1_000_000  # users of one device that are joined in one task
STEPS = 3  # steps of the score iteration between two tables


def device_uses(customers: DataFrame, devices: DataFrame, links: DataFrame) -> DataFrame:
    """Each pair of ``customer_id`` and ``device_id`` that is linked, once, if both exist."""
    known = links.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.join(devices.select("device_id"), "device_id", "left_semi").select("customer_id", "device_id").distinct()


def shared_uses(uses: DataFrame) -> DataFrame:
    """The uses of devices that two or more customers use, with the number of ``users``."""
    shared = uses.groupBy("device_id").agg(F.count("*").alias("users")).where("users > 1")
    return uses.join(stored(shared, "shared-devices"), "device_id")


def ring_members(uses: DataFrame) -> DataFrame:
    """``ring_id`` and ``customer_id`` of all customers who share a device with another one.

    A ring holds everybody connected by any chain of shared devices. Its id is the
    smallest customer id in it.
    """
    # The prefixes keep the two kinds of ids apart and sort customers first.
    ends = shared_uses(uses).select(F.concat(F.lit("c"), "customer_id").alias("a"), F.concat(F.lit("d"), "device_id").alias("b"))
    found = connected_components(ends).where(F.col("node").startswith("c"))
    return found.select(F.expr("substr(root, 2)").alias("ring_id"), F.expr("substr(node, 2)").alias("customer_id"))


def alerted_transactions(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Transactions with at least one alert."""
    return tx.join(alerts.select("transaction_id"), "transaction_id", "left_semi")


def fraud_rings(members: DataFrame, uses: DataFrame, tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row for each ring: its customers, devices, and alerted transactions on those devices.

    Transactions count by device, whoever made them, and once however many alerts
    they have. They are summed for each device before they meet the rings.
    """
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("customers"))
    money = F.sum("amount").cast("decimal(22,2)")
    behind = alerted_transactions(tx, alerts).groupBy("device_id").agg(F.count("*").alias("n"), money.alias("amount"))
    devices = uses.join(members, "customer_id").select("ring_id", "device_id").distinct()
    totals = devices.join(behind, "device_id", "left").groupBy("ring_id").agg(
        F.count("*").alias("devices"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("alerted_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("alerted_amount"),
    )
    return sizes.join(totals, "ring_id").select("ring_id", "customers", "devices", "alerted_transactions", "alerted_amount")


def suspicion_scores(customers: DataFrame, uses: DataFrame, tx: DataFrame, alerts: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Score customers by their own alerted transactions and those of customers they share devices with.

    Customers and devices form a graph with an edge for each use. Every score is
    half the node's own ``alerts`` plus half of what its neighbours pass on; each
    passes its score on in equal parts. ``tolerance`` bounds the relative error
    of every single score, however far the customer is from any alert.

    A device with one user only returns a fixed part of that user's score, so it is
    worked into the customer's own equation, and the iteration runs over shared
    devices alone. Scores start at zero and only grow. A step shrinks the last
    growth per edge to a quarter at most, which bounds all growth to come. The
    iteration ends when that bound is small beside each score and no customer has
    been reached for the first time.
    """
    counts = alerted_transactions(tx, alerts).where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("*").alias("alerts"))
    # A device with very many users is split into parts, each joined on its own.
    part = F.pmod(F.xxhash64("customer_id"), F.ceil(F.col("users") / PART_USERS))
    shared = stored(shared_uses(uses).withColumn("part", part), "shared-uses")
    degrees = uses.groupBy("customer_id").agg(F.count("*").alias("degree"))
    partly = shared.groupBy("customer_id").agg(F.count("*").alias("shared"))
    nodes = customers.select("customer_id").join(counts, "customer_id", "left").join(degrees, "customer_id", "left").join(partly, "customer_id", "left")
    nodes = nodes.na.fill(0, ["alerts", "degree", "shared"])
    own_devices = F.when(F.col("degree") > 0, (F.col("degree") - F.col("shared")) / F.col("degree")).otherwise(0.0)
    nodes = stored(nodes.withColumn("rest", 1 - 0.25 * own_devices), "suspicion-nodes")
    alone = (0.5 * F.col("alerts") / F.col("rest")).alias("score")

    rounds = Rounds(customers.sparkSession, "suspicion")
    linked = nodes.where("shared > 0")
    scores = rounds.store("scores", linked.select("*", F.lit(0.0).alias("before"), alone))
    while _may_grow(scores, tolerance):
        after = scores
        for _ in range(STEPS):
            after = linked.join(_passed_on(after, shared), "customer_id").withColumn(
                "score", (0.5 * F.col("alerts") + 0.5 * F.col("received")) / F.col("rest")
            )
        last = scores.select("customer_id", F.col("score").alias("before"))
        scores = rounds.store("scores", after.join(last, "customer_id").select(*scores.columns))
    return nodes.where("shared = 0").select("customer_id", "alerts", alone).unionByName(scores.select("customer_id", "alerts", "score"))


def _passed_on(scores: DataFrame, shared: DataFrame) -> DataFrame:
    """What customers receive from shared devices after these have received the customers' scores."""
    given = shared.join(scores.select("customer_id", (F.col("score") / F.col("degree")).alias("given")), "customer_id")
    devices = given.groupBy("device_id", "users").agg((0.5 * F.sum("given") / F.col("users")).alias("given"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("users") / PART_USERS) - 1))
    devices = devices.select("device_id", "given", parts.alias("part"))
    return shared.join(devices, ["device_id", "part"]).groupBy("customer_id").agg(F.sum("given").alias("received"))


def _may_grow(scores: DataFrame, tolerance: float) -> bool:
    """Whether another round can still change some score by more than ``tolerance`` of it."""
    growth = (F.col("score") - F.col("before")) / F.col("degree")
    reached = F.col("score") > 0
    growth, weakest, fresh = scores.agg(
        F.max(growth), F.max(F.when(reached, F.col("degree") / F.col("score"))), F.max(reached & (F.col("before") == 0))
    ).first()
    return bool(fresh) or (weakest is not None and growth * weakest / (4**STEPS - 1) > tolerance)
