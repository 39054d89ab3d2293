"""Report jobs, the after-detection variants, and the named report views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import reports as rep
from fraudlens.plans.defaults import RUN_TS
from fraudlens.plans.loading import loaded
from fraudlens.plans.sql_parts import DISTINCT_TABLES, MARKED, PENDING_AND_NEW_ALERTS, week_sql
from fraudlens.config import DEFAULT_RULES
from fraudlens.functions.columns import above
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace
from fraudlens.sources.raw import FraudTables, one_per_key, open_tables, read_raw

# The four report views, in Spark SQL over the catalog tables. A view stores
# its text, so each read sees the tables as they are then.
REPORT_VIEWS = {
    "vi_flagged_transactions_summary": """
        SELECT t.transaction_id, c.customer_id, c.name AS customer_name, c.email, c.risk_score,
               a.account_id, a.account_type, t.device_id, t.amount, t.merchant, t.location,
               t.timestamp, t.reason, fa.severity, fa.created_at AS alert_created_at
        FROM {ns}.transactions t
        JOIN {ns}.accounts a ON t.account_id = a.account_id
        JOIN {ns}.customers c ON t.customer_id = c.customer_id
        LEFT JOIN {ns}.fraud_alerts fa ON t.transaction_id = fa.transaction_id
        WHERE t.is_flagged""",
    "vi_alerts_per_week": """
        SELECT CAST(year(created_at) AS INT) AS year,
               CAST(floor((dayofyear(created_at)
                           + pmod(dayofweek(trunc(created_at, 'year')) - 1, 7) - 1) / 7) + 1 AS INT) AS week,
               COUNT(*) AS total_alerts
        FROM {ns}.fraud_alerts
        GROUP BY 1, 2""",
    "vi_risk_score_buckets": """
        SELECT CASE WHEN risk_score < 50 THEN 'Low Risk'
                    WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk'
                    ELSE 'High Risk' END AS risk_level,
               COUNT(*) AS customer_count
        FROM {ns}.customers
        GROUP BY 1""",
    "vi_suspicious_activity_heatmap": """
        SELECT merchant, location, COUNT(*) AS flagged_count
        FROM {ns}.transactions
        WHERE is_flagged
        GROUP BY merchant, location""",
}


def register_views(ns: Namespace) -> DataFrame:
    """Create or replace the four report views over a namespace's tables; return ``(view_name, row_count)``."""
    for name, sql in REPORT_VIEWS.items():
        ns.spark.sql(f"CREATE OR REPLACE VIEW {ns.full_name(name)} AS {sql.format(ns=f'`{ns.name}`')}")
    counts = [
        ns.spark.table(ns.full_name(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in REPORT_VIEWS
    ]
    return reduce(DataFrame.unionByName, counts)


def _db(spark: SparkSession, folder: str) -> FraudTables:
    return open_tables(spark, folder).distinct()


def _after_detection(db: FraudTables) -> FraudTables:
    tx_after, new_alerts = det.detect(db.transactions, db.fraud_alerts, RUN_TS, "intended")
    return db.with_tables(transactions=tx_after, fraud_alerts=db.fraud_alerts.unionByName(new_alerts))


# -- folder-level jobs --------------------------------------------------------


def _flagged_tx(spark: SparkSession, folder: str, also=None) -> DataFrame:
    """Distinct transactions that are flagged (or match ``also``).

    The filter runs before the de-duplication shuffle, which is valid because
    repeated deliveries are identical rows.
    """
    cond = F.col("is_flagged")
    if also is not None:
        # In a filter a NULL flag counts as false, so the plain OR selects the
        # same rows and, unlike a coalesce, is pushed into the Parquet scan.
        cond = cond | also
    return one_per_key(read_raw(spark, folder, "transactions").where(cond), "transactions")


def flagged_transactions_summary(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder).with_tables(transactions=_flagged_tx(spark, folder))
    return rep.flagged_transactions_summary(db.transactions, db.accounts, db.customers, db.fraud_alerts)


def alerts_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return rep.alerts_per_week(read_raw(spark, folder, "fraud_alerts"), "sunday")


def alerts_per_week_monday(spark: SparkSession, folder: str) -> DataFrame:
    return rep.alerts_per_week(read_raw(spark, folder, "fraud_alerts"), "monday")


def risk_score_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return rep.risk_score_buckets(_db(spark, folder).customers)


def suspicious_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return rep.suspicious_activity_heatmap(_flagged_tx(spark, folder))


def alert_details(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return rep.alert_details(db.fraud_alerts, db.transactions, db.customers)


def heatmap_after_detection(spark: SparkSession, folder: str) -> DataFrame:
    tx = _flagged_tx(spark, folder, above(F.col("amount"), DEFAULT_RULES.threshold))
    return rep.heatmap_after_detection(tx, read_raw(spark, folder, "fraud_alerts"))


def flagged_summary_after_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The summary after a run. A row is in it if it was flagged or the run
    flags it, and only large rows can be flagged by a run, so only flagged or
    large transactions are read and de-duplicated."""
    large = above(F.col("amount"), DEFAULT_RULES.threshold)
    db = _after_detection(_db(spark, folder).with_tables(transactions=_flagged_tx(spark, folder, large)))
    return rep.flagged_transactions_summary(db.transactions, db.accounts, db.customers, db.fraud_alerts)


def weekly_alerts_after_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts after a run; only large transactions can raise alerts,
    so only those are de-duplicated."""
    large = above(F.col("amount"), DEFAULT_RULES.threshold)
    tx = one_per_key(read_raw(spark, folder, "transactions").where(large), "transactions")
    alerts = read_raw(spark, folder, "fraud_alerts")
    new_alerts = det.generate_alerts(det.pending_transactions(tx, alerts), RUN_TS)
    return rep.alerts_per_week(alerts.unionByName(new_alerts), "sunday")


def alert_customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted transactions, alerts, amounts and devices per customer."""
    db = _db(spark, folder)
    return rep.alert_customer_exposure(db.transactions, db.fraud_alerts, db.customers)


def register_report_views(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the tables into the catalog and register the report views over them."""
    return register_views(loaded(spark, folder, namespace, ("customers", "accounts", "transactions", "fraud_alerts")))


# -- the same results stated as DuckDB SQL over the raw tables ---------------

_SUMMARY = """
SELECT t.transaction_id, c.customer_id, c.name AS customer_name, c.email, c.risk_score,
       a.account_id, a.account_type, t.device_id, t.amount, t.merchant, t.location, t."timestamp",
       t.reason, fa.severity, fa.created_at AS alert_created_at
FROM {tx} t
JOIN acct a ON t.account_id = a.account_id
JOIN cust c ON t.customer_id = c.customer_id
LEFT JOIN {alerts} fa ON t.transaction_id = fa.transaction_id
WHERE t.is_flagged"""

FLAGGED_TRANSACTIONS_SUMMARY_SQL = f"""
WITH {DISTINCT_TABLES}
{_SUMMARY.format(tx="tx", alerts="alerts")}"""

FLAGGED_SUMMARY_AFTER_DETECTION_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS}, {MARKED},
all_alerts AS (SELECT * FROM alerts UNION ALL SELECT * FROM new_alerts)
{_SUMMARY.format(tx="marked", alerts="all_alerts")}"""


def _weekly(source: str, first_day: str) -> str:
    return f"""
SELECT CAST(year(created_at) AS INTEGER) AS year, {week_sql("created_at", first_day)} AS week,
       count(*) AS total_alerts
FROM {source}
GROUP BY 1, 2"""


ALERTS_PER_WEEK_SQL = _weekly("fraud_alerts", "sunday")

ALERTS_PER_WEEK_MONDAY_SQL = _weekly("fraud_alerts", "monday")

WEEKLY_ALERTS_AFTER_DETECTION_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS},
all_alerts AS (SELECT * FROM fraud_alerts UNION ALL SELECT * FROM new_alerts)
{_weekly("all_alerts", "sunday")}"""

_RISK = """
SELECT CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_level,
       count(*) AS customer_count
FROM (SELECT DISTINCT * FROM customers)
GROUP BY 1"""

RISK_SCORE_BUCKETS_SQL = _RISK

_HEATMAP = """
SELECT merchant, location, count(*) AS flagged_count
FROM (SELECT DISTINCT * FROM account_transactions)
WHERE is_flagged
GROUP BY merchant, location"""

SUSPICIOUS_ACTIVITY_HEATMAP_SQL = _HEATMAP

HEATMAP_AFTER_DETECTION_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS}
SELECT merchant, location, count(*) AS flagged_count
FROM tx
WHERE is_flagged OR transaction_id IN (SELECT transaction_id FROM pending)
GROUP BY merchant, location"""

ALERT_DETAILS_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT a.alert_id, a.transaction_id, a.severity, a.description, a.created_at,
       c.customer_id, c.name AS customer_name, c.email AS customer_email, t.amount, t."timestamp"
FROM alerts a
JOIN tx t ON a.transaction_id = t.transaction_id
JOIN cust c ON t.customer_id = c.customer_id
ORDER BY a.created_at DESC NULLS LAST, a.alert_id"""

REGISTER_REPORT_VIEWS_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT 'vi_flagged_transactions_summary' AS view_name,
       (SELECT count(*) FROM ({_SUMMARY.format(tx="tx", alerts="alerts")})) AS row_count
UNION ALL SELECT 'vi_alerts_per_week', (SELECT count(*) FROM ({_weekly("alerts", "sunday")}))
UNION ALL SELECT 'vi_risk_score_buckets', (SELECT count(*) FROM ({_RISK}))
UNION ALL SELECT 'vi_suspicious_activity_heatmap', (SELECT count(*) FROM ({_HEATMAP}))"""

ALERT_CUSTOMER_EXPOSURE_SQL = f"""
WITH {DISTINCT_TABLES},
per_tx AS (
  SELECT transaction_id, count(*) AS alerts FROM fraud_alerts
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
alerted AS (
  SELECT tx.customer_id, tx.device_id, tx.amount, per_tx.alerts
  FROM tx JOIN per_tx USING (transaction_id) WHERE tx.customer_id IS NOT NULL),
by_customer AS (
  SELECT customer_id, count(*) AS alerted_transactions, CAST(sum(alerts) AS BIGINT) AS alerts,
         sum(amount) AS alerted_amount, max(amount) AS largest_amount,
         count(DISTINCT device_id) AS devices
  FROM alerted GROUP BY customer_id)
SELECT b.customer_id, c.name, b.alerted_transactions, b.alerts, b.alerted_amount,
       b.largest_amount, b.devices
FROM by_customer b LEFT JOIN (SELECT DISTINCT customer_id, name FROM cust) c USING (customer_id)"""
