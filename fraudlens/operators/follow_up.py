"""After alerts were raised: cases for analysts, and an audit of the runs that raised them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, SEVERITIES, DetectionRules
from fraudlens.functions.columns import above


def customer_alerts(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts with the customer and amount of their transaction.

    Alerts without a time, and those whose transaction is missing or has no customer, are left out.
    """
    dated = alerts.where("created_at is not null").select("alert_id", "transaction_id", "severity", "created_at")
    owned = tx.where("customer_id is not null").select("transaction_id", "customer_id", "amount")
    return dated.join(owned, "transaction_id")


def alerts_in_cases(alerts: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each of :func:`customer_alerts` with ``opened_at``, the time of the first alert of its case.

    An alert goes on with its customer's case if it came at most ``gap_days`` (one or
    more) after the one before. Alerts of one day always share a case, so only the
    first and the last of each day are put in order: a customer with very
    many alerts has no more rows there than days.
    """
    dated = alerts.withColumn("day", F.to_date("created_at"))
    days = dated.groupBy("customer_id", "day").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    order = Window.partitionBy("customer_id").orderBy("day")
    goes_on = F.col("first") <= F.lag("last").over(order) + F.expr(f"interval {gap_days} days")
    opened = F.last(F.when(~F.coalesce("goes_on", F.lit(False)), F.col("first")), ignorenulls=True).over(order)
    cases = days.withColumn("goes_on", goes_on).select("customer_id", "day", opened.alias("opened_at"))
    return dated.join(cases, ["customer_id", "day"]).drop("day")


def investigation_cases(assigned: DataFrame) -> DataFrame:
    """A row for each case of :func:`alerts_in_cases`; the amount of a transaction counts once in a case."""
    label = F.lower(F.rtrim("severity"))
    tier = F.coalesce(*[F.when(label == s.lower(), F.lit(i)) for i, s in enumerate(SEVERITIES)])
    per_tx = assigned.groupBy("customer_id", "opened_at", "transaction_id").agg(
        F.max("created_at").alias("last"), F.count("*").alias("n"), F.first("amount").alias("amount"), F.max(tier).alias("tier")
    )
    return per_tx.groupBy("customer_id", "opened_at").agg(
        F.max("last").alias("last_alert_at"),
        F.sum("n").alias("alerts"),
        F.count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.coalesce(*[F.when(F.max("tier") == i, F.lit(s)) for i, s in enumerate(SEVERITIES)]).alias("severity"),
    )


def due_transactions(
    tx: DataFrame, arrivals: DataFrame, alerts: DataFrame, last_run: dt.datetime, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Large transactions with ``run_at``, the first nightly run after they arrived, and what became of them.

    Runs are daily at the time of day of ``last_run``. A transaction arrives with its
    first dated delivery; one without any, or that came too late for the last run, is left out.
    ``alerted`` says whether it has an alert, ``late`` whether the first dated one came after the run.
    """
    hour = F.make_dt_interval(hours=F.lit(last_run.hour), mins=F.lit(last_run.minute), secs=F.lit(last_run.second))
    arrived = arrivals.where("received_at is not null").groupBy("transaction_id").agg(F.min("received_at").alias("arrived"))
    run_at = F.date_add(F.to_date(F.col("arrived") - hour), 1).cast("timestamp_ntz") + hour
    large = tx.where(above(F.col("amount"), rules.threshold)).select("transaction_id")
    due = large.join(arrived.withColumn("run_at", run_at).where(F.col("run_at") <= F.lit(last_run).cast("timestamp_ntz")), "transaction_id")
    first = alerts.where("transaction_id is not null").groupBy("transaction_id").agg(F.min("created_at").alias("created_at"), F.count("*").alias("n"))
    late = F.coalesce(F.col("created_at") > F.col("run_at"), F.lit(False))
    return due.join(first, "transaction_id", "left").select("transaction_id", "run_at", F.col("n").isNotNull().alias("alerted"), late.alias("late"))


def audited_runs(due: DataFrame) -> DataFrame:
    """Counts of :func:`due_transactions` for each run at which any was due."""
    return due.groupBy("run_at").agg(
        F.count("*").alias("due"), F.count_if("alerted").alias("alerted"), F.count_if("late").alias("late"), F.count_if(~F.col("alerted")).alias("missed")
    )
