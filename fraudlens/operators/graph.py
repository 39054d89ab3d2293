"""The customer -> device -> transaction -> alert graph as DataFrames.

Each node label is a frame of its properties and each edge type a frame of
``(src, dst)``. Every pattern has a fixed length, so paths are chains of
equi-joins. A device shared by many customers multiplies paths (every user
is paired with every alert on it), so the aggregates below count alerts per
device first and multiply by the device's users afterwards; only
:func:`alert_paths` and :func:`alert_facts`, whose output *is* one row per
path, expand the chain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import SEVERITIES

PATH_COLUMNS = [
    "customer_id",
    "customer_name",
    "customer_email",
    "device_id",
    "device_type",
    "ip_address",
    "transaction_id",
    "amount",
    "merchant",
    "location",
    "timestamp",
    "alert_id",
    "severity",
    "description",
    "created_at",
]

TRANSACTION_COLUMNS = ["transaction_id", "amount", "merchant", "location", "timestamp"]

ALERT_COLUMNS = ["alert_id", "severity", "description", "created_at"]

FACT_COLUMNS = ["severity", "created_at", "amount", "merchant", "location"]


def customer_nodes(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name", "email")


def device_nodes(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", "device_type", "ip_address")


def uses_edges(links: DataFrame, customers: DataFrame, devices: DataFrame) -> DataFrame:
    """USES where both ends exist; other links are dropped silently."""
    return (
        links.join(customers.select("customer_id"), "customer_id", "left_semi")
        .join(devices.select("device_id"), "device_id", "left_semi")
        .select(F.col("customer_id").alias("src"), F.col("device_id").alias("dst"))
    )


def _tx_on_known_device(tx: DataFrame, devices: DataFrame) -> DataFrame:
    return tx.join(devices.select("device_id"), "device_id", "left_semi")


def transaction_nodes(tx: DataFrame, devices: DataFrame) -> DataFrame:
    """Transaction nodes: transactions whose device exists."""
    return _tx_on_known_device(tx, devices).select(*TRANSACTION_COLUMNS)


def used_in_edges(tx: DataFrame, devices: DataFrame) -> DataFrame:
    """USED_IN from each device to the transaction nodes made on it."""
    return _tx_on_known_device(tx, devices).select(
        F.col("device_id").alias("src"), F.col("transaction_id").alias("dst")
    )


def alert_nodes(alerts: DataFrame, tx_nodes: DataFrame) -> DataFrame:
    """Alert nodes: alerts whose transaction is a node."""
    return alerts.join(tx_nodes.select("transaction_id"), "transaction_id", "left_semi").select(*ALERT_COLUMNS)


def triggered_edges(alerts: DataFrame, tx_nodes: DataFrame) -> DataFrame:
    """TRIGGERED from a transaction node to each of its alerts."""
    return alerts.join(tx_nodes.select("transaction_id"), "transaction_id", "left_semi").select(
        F.col("transaction_id").alias("src"), F.col("alert_id").alias("dst")
    )


@dataclass(frozen=True)
class FraudGraph:
    """Four node frames and three edge frames.

    A graph built from the tables also keeps ``alerted``, each alert with its
    transaction and device, and ``users``, each device with its users. Paths and
    counts start from these: one join each, where nodes and edges would need one
    for every step.
    """

    customer: DataFrame
    device: DataFrame
    transaction: DataFrame
    alert: DataFrame
    uses: DataFrame
    used_in: DataFrame
    triggered: DataFrame
    alerted: DataFrame | None = None
    users: DataFrame | None = None

    def elements(self) -> list[tuple[str, DataFrame]]:
        labels = {
            "customer": "Customer",
            "device": "Device",
            "transaction": "Transaction",
            "alert": "Alert",
            "uses": "USES",
            "used_in": "USED_IN",
            "triggered": "TRIGGERED",
        }
        return [(label, getattr(self, name)) for name, label in labels.items()]


def build_graph(
    customers: DataFrame,
    devices: DataFrame,
    links: DataFrame,
    tx: DataFrame,
    alerts: DataFrame,
) -> FraudGraph:
    """All seven graph frames from the tables; dangling rows are dropped."""
    tx_nodes = transaction_nodes(tx, devices)
    return FraudGraph(
        customer=customer_nodes(customers),
        device=device_nodes(devices),
        transaction=tx_nodes,
        alert=alert_nodes(alerts, tx_nodes),
        uses=uses_edges(links, customers, devices),
        used_in=used_in_edges(tx, devices),
        triggered=triggered_edges(alerts, tx_nodes),
        alerted=alerts.select("alert_id", "transaction_id", "severity", "description", "created_at").join(
            tx.where(F.col("device_id").isNotNull()).select("transaction_id", "device_id", "amount", "merchant", "location", "timestamp"),
            "transaction_id",
        ),
        # Customers come last, so a later join on device_id shuffles this side anew and a shared terminal can be split.
        users=links.select("customer_id", "device_id")
        .join(device_nodes(devices), "device_id")
        .join(customers.select("customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email")), "customer_id"),
    )


def graph_of_known(customers: DataFrame, devices: DataFrame, links: DataFrame, tx: DataFrame, alerts: DataFrame) -> FraudGraph:
    """The graph where every transaction is on a known device and every alert has one of these transactions."""
    return FraudGraph(
        customer=customer_nodes(customers),
        device=device_nodes(devices),
        transaction=tx.select(*TRANSACTION_COLUMNS),
        alert=alerts.select(*ALERT_COLUMNS),
        uses=uses_edges(links, customers, devices),
        used_in=tx.select(F.col("device_id").alias("src"), F.col("transaction_id").alias("dst")),
        triggered=alerts.select(F.col("transaction_id").alias("src"), F.col("alert_id").alias("dst")),
    )


def _alerts_by_device(
    g: FraudGraph, alert_cols: tuple[str, ...] = (), tx_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Each TRIGGERED alert with the device its transaction was made on.

    The edges alone give ``(alert_id, transaction_id, device_id)``: an edge
    exists only between existing nodes. Node properties are joined only when
    asked for, so an aggregate carries no column it does not need. Of a graph
    built from tables, alerts on unknown devices are still among them; joining
    the users of devices leaves those out.
    """
    if g.alerted is not None:
        return g.alerted.select("alert_id", "transaction_id", "device_id", *alert_cols, *tx_cols)
    base = g.triggered.select(F.col("dst").alias("alert_id"), F.col("src").alias("transaction_id")).join(
        g.used_in.select(F.col("dst").alias("transaction_id"), F.col("src").alias("device_id")),
        "transaction_id",
    )
    if alert_cols:
        base = base.join(g.alert.select("alert_id", *alert_cols), "alert_id")
    if tx_cols:
        base = base.join(g.transaction.select("transaction_id", *tx_cols), "transaction_id")
    return base


def alert_paths(g: FraudGraph) -> DataFrame:
    """Every customer -> device -> transaction -> alert path, flattened.

    Alerts are joined to their transactions first (one-to-one on a unique
    key), and expanded to the device's users last.
    """
    alert_props = ("severity", "description", "created_at")
    tx_props = ("amount", "merchant", "location", "timestamp")
    return _alerts_by_device(g, alert_props, tx_props).join(_device_users(g), "device_id").select(*PATH_COLUMNS)


def _device_users(g: FraudGraph) -> DataFrame:
    """Each device with its properties and one of its users, a row per USES edge."""
    if g.users is not None:
        return g.users
    names = g.customer.select("customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    edges = g.uses.select(F.col("src").alias("customer_id"), F.col("dst").alias("device_id"))
    return edges.join(g.device, "device_id").join(names, "customer_id")


def alert_facts(g: FraudGraph) -> DataFrame:
    """One fact row per path: alert severity and time, transaction amount and place."""
    users = _device_users(g).select("device_id")
    facts = _alerts_by_device(g, ("severity", "created_at"), ("amount", "merchant", "location"))
    return facts.join(users, "device_id").select(*FACT_COLUMNS)


def _users_per_device(g: FraudGraph) -> DataFrame:
    return _device_users(g).groupBy("device_id").agg(F.count(F.lit(1)).alias("users"))


def _path_counts(
    g: FraudGraph, alert_cols: tuple[str, ...] = (), tx_cols: tuple[str, ...] = (), by=None
) -> DataFrame:
    """Path count grouped by alert and transaction properties.

    Alerts are counted per (device, properties) with map-side partial
    aggregation, then multiplied by the device's number of users, so the
    path fan-out is never materialised, however many users share a device.
    """
    by = list(by) if by is not None else [*alert_cols, *tx_cols]
    per_device = (
        _alerts_by_device(g, alert_cols, tx_cols)
        .groupBy("device_id", *by)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_device.join(_users_per_device(g), "device_id")
        .groupBy(*by)
        .agg(F.sum(F.col("n") * F.col("users")).cast("bigint").alias("count"))
    )


def most_flagged_customers(g: FraudGraph, k: int = 5) -> DataFrame:
    """The ``k`` customer names with the most paths (namesakes merge).

    Ties break by name ascending with NULL last. The path count per customer
    is the sum over the customer's devices of alerts on that device.
    """
    alerts_per_device = _alerts_by_device(g).groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = (
        _device_users(g).select("device_id", F.col("customer_name").alias("name"))
        .join(alerts_per_device, "device_id")
    )
    return (
        per_customer.groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("alerts"))
        .orderBy(F.col("alerts").desc(), F.col("name").asc_nulls_last())
        .limit(k)
    )


def shared_device_alerts(g: FraudGraph, min_users: int = 2) -> DataFrame:
    """Devices used by ``min_users`` or more customers that carry alerts.

    A shared device links every one of its users to every alert raised on
    it: the pattern of shared terminals and of devices taken over from their
    owner. Returns ``(device_id, device_type, users, alerts, paths)`` with
    ``paths = users * alerts``, the device's share of the alert paths. Both
    counts are per-device aggregates, so the user-alert pairs are never
    built, however many customers share a terminal.
    """
    users = _users_per_device(g).where(F.col("users") >= F.lit(min_users))
    alerts = _alerts_by_device(g).groupBy("device_id").agg(F.count(F.lit(1)).alias("alerts"))
    return (
        users.join(alerts, "device_id")
        .join(g.device.select("device_id", "device_type"), "device_id")
        .select(
            "device_id",
            "device_type",
            F.col("users").cast("bigint").alias("users"),
            F.col("alerts").cast("bigint").alias("alerts"),
            (F.col("users") * F.col("alerts")).cast("bigint").alias("paths"),
        )
    )


def alert_distribution(g: FraudGraph) -> DataFrame:
    """Alert count per exact severity over TRIGGERED edges (users play no part)."""
    return g.alert.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))


def severity_counts(g: FraudGraph) -> DataFrame:
    """Path count for Moderate, High and Critical in that order, 0 when absent."""
    spark = g.alert.sparkSession
    order = spark.createDataFrame(
        [(i, s) for i, s in enumerate(SEVERITIES)], "rank INT, severity STRING"
    )
    standard = _with_alerts(g, lambda alerts: alerts.where(F.col("severity").isin(*SEVERITIES)))
    counts = _path_counts(standard, ("severity",))
    return (
        order.join(counts, "severity", "left")
        .select("rank", "severity", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("rank")
        .drop("rank")
    )


def daily_alert_trend(g: FraudGraph) -> DataFrame:
    """Path count per calendar day of alert creation, ascending; NULL days dropped."""
    dated = _with_alerts(g, lambda alerts: alerts.where("created_at is not null").withColumn("date", F.to_date("created_at")))
    return _path_counts(dated, ("date",)).orderBy("date")


def merchant_location_pivot(g: FraudGraph) -> DataFrame:
    """Path count for each merchant and location, over alerts with a severity.

    One row for each pair that has paths: ``merchant``, ``location``, ``count``.
    Rows with a NULL merchant or location are left out.
    """
    rated = _with_alerts(g, lambda alerts: alerts.where("severity is not null"))
    counts = _path_counts(rated, ("severity",), ("merchant", "location"), by=("merchant", "location"))
    return counts.where("merchant is not null and location is not null")


def _with_alerts(g: FraudGraph, change: Callable[[DataFrame], DataFrame]) -> FraudGraph:
    """``g`` with its alerts filtered or extended by ``change``."""
    return replace(g, alert=change(g.alert), alerted=None if g.alerted is None else change(g.alerted))
