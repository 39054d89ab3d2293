"""The four report views and the alert listing.

Customers and accounts grow with the data, so no join here forces a
broadcast; adaptive execution switches a join to broadcast at run time when
a side turns out small, and splits skewed partitions (the corporate
customer's single account holds about a tenth of all transactions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, DetectionRules
from fraudlens.functions.columns import above, week_of_year

SUMMARY_COLUMNS = [
    "transaction_id",
    "customer_id",
    "customer_name",
    "email",
    "risk_score",
    "account_id",
    "account_type",
    "device_id",
    "amount",
    "merchant",
    "location",
    "timestamp",
    "reason",
    "severity",
    "alert_created_at",
]

ALERT_DETAIL_COLUMNS = [
    "alert_id",
    "transaction_id",
    "severity",
    "description",
    "created_at",
    "customer_id",
    "customer_name",
    "customer_email",
    "amount",
    "timestamp",
]


def flagged_transactions_summary(
    tx: DataFrame, accounts: DataFrame, customers: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Flagged transactions with their account, customer and any alerts.

    Inner joins to the account and to the transaction's own customer (the
    account need not belong to it), then a left join to alerts, so a
    transaction with two alerts gives two rows and one with none gives NULL
    alert columns. The alert join goes first, while the transactions are
    still partitioned by ``transaction_id``.
    """
    flagged = tx.where(F.col("is_flagged"))
    alert_cols = alerts.select(
        "transaction_id", "severity", F.col("created_at").alias("alert_created_at")
    ).where(F.col("transaction_id").isNotNull())
    acct = accounts.select("account_id", "account_type")
    cust = customers.select(
        "customer_id", F.col("name").alias("customer_name"), "email", "risk_score"
    )
    return (
        flagged.join(alert_cols, "transaction_id", "left")
        .join(acct, "account_id", "inner")
        .join(cust, "customer_id", "inner")
        .select(*SUMMARY_COLUMNS)
    )


def alerts_per_week(alerts: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Alert count per calendar year and (non-ISO) week of ``created_at``.

    Every alert row counts; a NULL ``created_at`` is one group with NULL year
    and week.
    """
    return (
        alerts.select(
            F.year("created_at").cast("int").alias("year"),
            week_of_year(F.col("created_at"), week_start).alias("week"),
        )
        .groupBy("year", "week")
        .agg(F.count(F.lit(1)).alias("total_alerts"))
    )


def risk_level(score) -> F.Column:
    """'Low Risk' below 50, 'Medium Risk' 50-75, else 'High Risk' (NULL too)."""
    return (
        F.when(score < 50, F.lit("Low Risk"))
        .when(score.between(50, 75), F.lit("Medium Risk"))
        .otherwise(F.lit("High Risk"))
    )


def risk_score_buckets(customers: DataFrame) -> DataFrame:
    """Customer count per risk level; an empty level gives no row."""
    return (
        customers.select(risk_level(F.col("risk_score")).alias("risk_level"))
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def suspicious_activity_heatmap(tx: DataFrame) -> DataFrame:
    """Flagged-transaction count per exact (merchant, location); NULL is a group."""
    return (
        tx.where(F.col("is_flagged"))
        .groupBy("merchant", "location")
        .agg(F.count(F.lit(1)).alias("flagged_count"))
    )


def heatmap_after_detection(
    tx: DataFrame, alerts: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """The heatmap as it stands once a detection run has flagged pending rows.

    A transaction counts if it is flagged or pending. Only transactions above
    the threshold that are not yet flagged need the alert lookup, so the
    anti join sees that slice alone.
    """
    flagged = tx.where(F.col("is_flagged")).select("merchant", "location")
    alerted = alerts.select("transaction_id").where(F.col("transaction_id").isNotNull())
    newly = (
        tx.where(above(F.col("amount"), rules.threshold) & ~F.coalesce(F.col("is_flagged"), F.lit(False)))
        .join(alerted, "transaction_id", "left_anti")
        .select("merchant", "location")
    )
    return (
        flagged.unionByName(newly)
        .groupBy("merchant", "location")
        .agg(F.count(F.lit(1)).alias("flagged_count"))
    )


def alert_details(alerts: DataFrame, tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Every alert with its transaction and customer, newest first.

    Inner joins on ``transaction_id`` and the transaction's ``customer_id``;
    no flag filter. Ordered by ``created_at`` descending (NULL last), then
    ``alert_id``, which breaks the ties among alerts of one run.
    """
    t = tx.select("transaction_id", "customer_id", "amount", "timestamp")
    c = customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    return (
        alerts.join(t, "transaction_id", "inner")
        .join(c, "customer_id", "inner")
        .select(*ALERT_DETAIL_COLUMNS)
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("alert_id").asc())
    )


def alert_customer_exposure(tx: DataFrame, alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer, the money behind their alerts, to rank investigation work.

    An alerted transaction is attributed to its own customer and counts once,
    however many alerts it has. Returns ``(customer_id, name,
    alerted_transactions, alerts, alerted_amount, largest_amount, devices)``,
    ``devices`` being the distinct devices the alerted transactions were made
    on. Transactions without a customer are left out; a customer missing
    from ``customers`` keeps a NULL name. Alerts are counted per transaction
    before the join, and every aggregate is partial, so a customer holding a
    large share of all transactions still costs one row per task.
    """
    per_tx = (
        alerts.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    alerted = (
        tx.where(F.col("customer_id").isNotNull())
        .select("transaction_id", "customer_id", "device_id", "amount")
        .join(per_tx, "transaction_id")
    )
    by_customer = alerted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alerted_transactions"),
        F.sum("alerts").cast("bigint").alias("alerts"),
        F.sum("amount").alias("alerted_amount"),
        F.max("amount").alias("largest_amount"),
        F.countDistinct("device_id").alias("devices"),
    )
    return by_customer.join(customers.select("customer_id", "name"), "customer_id", "left").select(
        "customer_id",
        "name",
        "alerted_transactions",
        "alerts",
        "alerted_amount",
        "largest_amount",
        "devices",
    )
