"""High-amount detection as DataFrame transformations.

These functions only describe the new rows; :mod:`fraudlens.plans.detection`
persists them. The pending set is always computed with a ``left_anti`` join
on ``transaction_id`` against the whole alert table: limiting the alert side
by date would make old transactions alert again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, DetectionRules
from fraudlens.functions.columns import above, alert_description, severity_tier, stable_uuid
from fraudlens.operators.behaviour import location_mismatches
from fraudlens.schema import FRAUD_ALERTS, TRANSACTIONS

# Alert ids are derived from the transaction id under this namespace, so a
# retried run produces the same alert for the same transaction.
ALERT_ID_NAMESPACE = "alert"


def flag_on_ingest(tx: DataFrame, rules: DetectionRules = DEFAULT_RULES) -> DataFrame:
    """Set the arrival flag: above the threshold flagged with 'High amount'.

    Every other transaction gets flag false and a NULL reason; the delivered
    flag and reason are replaced.
    """
    hit = above(F.col("amount"), rules.threshold)
    return tx.withColumns(
        {
            "is_flagged": F.coalesce(hit, F.lit(False)),
            "reason": F.when(hit, F.lit(rules.ingest_reason)).otherwise(F.lit(None).cast("string")),
        }
    ).select(*TRANSACTIONS.columns)


def pending_transactions(
    tx: DataFrame, alerts: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Transactions above the threshold that have no alert yet, whatever their flag.

    An alert with a NULL transaction id matches nothing, and an alert of any
    severity counts.
    """
    alerted = alerts.select("transaction_id").where(F.col("transaction_id").isNotNull())
    return tx.where(above(F.col("amount"), rules.threshold)).join(
        alerted, "transaction_id", "left_anti"
    )


def generate_alerts(
    pending: DataFrame, run_ts: dt.datetime, rules: DetectionRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One alert per pending transaction: tier, description and run time.

    ``alert_id`` is a UUID-shaped hash of the transaction id, so it is unique
    per transaction and the same on every retry. Columns of the transaction
    named in ``keep`` follow the alert's own.
    """
    return pending.select(
        stable_uuid(ALERT_ID_NAMESPACE, "id", F.col("transaction_id")).alias("alert_id"),
        F.col("transaction_id"),
        severity_tier(F.col("amount"), rules).alias("severity"),
        alert_description(F.col("amount")).alias("description"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
        *keep,
    )


def location_alerts(tx: DataFrame, alerts: DataFrame, run_ts: dt.datetime, rules: DetectionRules = DEFAULT_RULES) -> DataFrame:
    """One alert for each transaction made within an hour of another one elsewhere.

    Large ones are Critical, others Moderate, each with its own description. A
    transaction that has an alert with either description gets no other one;
    alerts for other causes don't matter. The event time follows the alert's columns.
    """
    causes = [rules.large_elsewhere, rules.elsewhere]
    known = alerts.where(F.col("description").isin(causes)).select("transaction_id")
    large = above(F.col("amount"), rules.threshold)
    return location_mismatches(tx).join(known, "transaction_id", "left_anti").select(
        stable_uuid(ALERT_ID_NAMESPACE, "location", F.col("transaction_id")).alias("alert_id"),
        "transaction_id",
        F.when(large, F.lit("Critical")).otherwise(F.lit("Moderate")).alias("severity"),
        F.when(large, F.lit(rules.large_elsewhere)).otherwise(F.lit(rules.elsewhere)).alias("description"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
        "timestamp",
    )


def is_large(rules: DetectionRules = DEFAULT_RULES) -> Column:
    """Whether a transaction's amount is above the threshold (NULL is not)."""
    return F.coalesce(above(F.col("amount"), rules.threshold), F.lit(False))


def flag_pending(
    large: DataFrame, alerts_before: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Transactions above the threshold after a run: those without an alert flagged.

    ``large`` holds only rows that pass :func:`is_large`. The alert ids meet
    them in one left join with a match marker, so no second scan is needed to
    tell pending rows from alerted ones.
    """
    alerted = (
        alerts_before.select("transaction_id")
        .where(F.col("transaction_id").isNotNull())
        .distinct()
        .withColumn("_alerted", F.lit(True))
    )
    pending = F.col("_alerted").isNull()
    return (
        large.join(alerted, "transaction_id", "left")
        .withColumns(
            {
                "is_flagged": F.when(pending, F.lit(True)).otherwise(F.col("is_flagged")),
                "reason": F.when(pending, F.lit(rules.detection_reason)).otherwise(F.col("reason")),
            }
        )
        .select(*TRANSACTIONS.columns)
    )


def mark_flagged(
    tx: DataFrame, alerts_before: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """The transactions after a run: pending ones flagged with the detection reason.

    ``alerts_before`` is the alert table as it was before the run added its
    alerts. Only a transaction above the threshold can change, so only those
    rows (a small share of the table) are shuffled to meet the alert ids;
    every other transaction streams straight through, NULL flags too.
    """
    hit = is_large(rules)
    rest = tx.where(~hit).select(*TRANSACTIONS.columns)
    return rest.unionByName(flag_pending(tx.where(hit), alerts_before, rules))


def detect(
    tx: DataFrame,
    alerts: DataFrame,
    run_ts: dt.datetime,
    mode: str = "intended",
    rules: DetectionRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """One detection run in memory: ``(transactions after, new alerts)``.

    ``mode="intended"`` flags the pending transactions as the rule means to;
    ``mode="as_written"`` leaves the transactions untouched, which is how the
    original procedure behaves (its update searched for pending rows after
    they had been given alerts, so it never matched). Both raise the same
    alerts. The caller appends the new alerts to the alert table.
    """
    if mode not in ("intended", "as_written"):
        raise ValueError(f"unknown detection mode {mode!r}")
    new_alerts = generate_alerts(pending_transactions(tx, alerts, rules), run_ts, rules)
    tx_after = mark_flagged(tx, alerts, rules) if mode == "intended" else tx
    return tx_after, new_alerts.select(*FRAUD_ALERTS.columns)
