"""Jobs that follow up on alerts: investigation cases and the audit of detection runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import follow_up
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace
from fraudlens.sources.raw import one_per_key, read_raw
from fraudlens.sources.shared import stored

CASE_ALERTS_TABLE = "case_alerts"
MISSED_TABLE = "missed_transactions"
LAST_RUN = dt.datetime(2025, 11, 30, 2)  # the last nightly run; give a later one as the data go on


def investigation_cases(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Group each customer's alerts into cases; the alerts of each case go to the table ``case_alerts``."""
    tx = one_per_key(read_raw(spark, folder, "transactions"), "transactions")
    alerts = stored(follow_up.customer_alerts(tx, read_raw(spark, folder, "fraud_alerts").distinct()), "customer-alerts")
    assigned = stored(follow_up.alerts_in_cases(alerts), "case-alerts")
    Namespace(spark, namespace).replace(CASE_ALERTS_TABLE, assigned.select("alert_id", "customer_id", "opened_at"))
    return follow_up.investigation_cases(assigned)


def audit_detection_runs(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """Check whether each nightly run alerted what had arrived; those without any alert go to ``missed_transactions``."""
    tx = one_per_key(read_raw(spark, folder, "transactions"), "transactions")
    arrivals, alerts = (read_raw(spark, folder, t) for t in ("transaction_arrivals", "fraud_alerts"))
    due = stored(follow_up.due_transactions(tx, arrivals, alerts, last_run), "due-transactions")
    Namespace(spark, namespace).replace(MISSED_TABLE, due.where("not alerted").select("transaction_id", "run_at"))
    return follow_up.audited_runs(due)


# -- the same results stated as DuckDB SQL over the raw tables ---------------

INVESTIGATION_CASES_SQL = """
WITH a AS (
  SELECT f.*, t.customer_id, t.amount
  FROM (SELECT DISTINCT * FROM fraud_alerts) f JOIN (SELECT DISTINCT * FROM account_transactions) t USING (transaction_id)
  WHERE f.created_at IS NOT NULL AND t.customer_id IS NOT NULL),
o AS (
  SELECT *, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 7 DAY THEN 0 ELSE 1 END AS opens
  FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, alert_id)),
c AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY created_at, alert_id) AS n FROM o),
once AS (SELECT customer_id, n, transaction_id, any_value(amount) AS amount FROM c GROUP BY ALL),
money AS (SELECT customer_id, n, sum(amount)::DECIMAL(22,2) AS amount FROM once GROUP BY ALL)
SELECT customer_id, min(created_at) AS opened_at, max(created_at) AS last_alert_at, count(*) AS alerts,
  count(DISTINCT transaction_id) AS transactions, any_value(money.amount) AS amount,
  CASE max(CASE lower(rtrim(severity)) WHEN 'critical' THEN 3 WHEN 'high' THEN 2 WHEN 'moderate' THEN 1 END)
    WHEN 3 THEN 'Critical' WHEN 2 THEN 'High' WHEN 1 THEN 'Moderate' END AS severity
FROM c JOIN money USING (customer_id, n) GROUP BY customer_id, n"""

AUDIT_DETECTION_RUNS_SQL = """
WITH r AS (SELECT transaction_id, min(received_at) AS arrived FROM transaction_arrivals GROUP BY 1),
runs AS (SELECT unnest(generate_series(
  (SELECT date_trunc('day', min(arrived)) FROM r) + INTERVAL 2 HOUR, TIMESTAMP '2025-11-30 02:00:00', INTERVAL 1 DAY)) AS run_at),
d AS (
  SELECT t.transaction_id, (SELECT min(run_at) FROM runs WHERE run_at > r.arrived) AS run_at
  FROM (SELECT DISTINCT * FROM account_transactions) t JOIN r USING (transaction_id) WHERE t.amount > 4000),
f AS (SELECT transaction_id, min(created_at) AS created_at FROM fraud_alerts GROUP BY 1)
SELECT run_at, count(*) AS due, count(f.transaction_id) AS alerted,
  count(*) FILTER (f.created_at > run_at) AS late, count(*) - count(f.transaction_id) AS missed
FROM d LEFT JOIN f USING (transaction_id) WHERE run_at IS NOT NULL GROUP BY run_at"""
