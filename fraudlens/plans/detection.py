"""Detection runs persisted restart-safely, and the detection-side jobs.

A persisted run writes the updated transactions **first** and appends the
new alerts second. Pending is "above the threshold and no alert", whatever
the flag, so after a crash between the two writes the transactions are still
pending and a rerun raises exactly the missing alerts (alert ids derive from
transaction ids, so they come out the same). With nothing pending a run
writes nothing, so a second run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, DetectionRules
from fraudlens.functions.columns import above
from fraudlens.operators import detection as det
from fraudlens.operators.keys import split_by_keys
from fraudlens.operators.reports import alert_details
from fraudlens.operators.synthetic import assign_identities, inject_probe_transactions
from fraudlens.plans.defaults import RUN_TS, SEED
from fraudlens.plans.loading import loaded, merge_transactions
from fraudlens.plans.sql_parts import DISTINCT_TABLES, MARKED, PENDING_AND_NEW_ALERTS, uniform, uuid_of
from fraudlens.schema import FRAUD_ALERTS, IDENTITY_LOOKUP
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace, by_month, month_of, with_month
from fraudlens.sources.raw import one_per_key, read_raw, read_table, table_path
from fraudlens.sources.shared import stored


# The tables a detection run reads and writes.
DETECTION_TABLES = ("transactions", "fraud_alerts")


def record_alerts(ns: Namespace, alerts: DataFrame, reason: Column | None) -> DataFrame:
    """Persist new alerts and flag their transactions with ``reason`` (None: leave them as they are).

    ``alerts`` has the alert columns and the event time of the transaction, which
    tells the months to rewrite. Transactions come first. They don't decide
    which alerts are missing, so a run that stopped in between raises the same
    alerts when it is run again. Returns the alerts.
    """
    new = stored(alerts.withColumn("month", month_of(F.col("timestamp"))), "new-alerts")
    # One value per calendar month, however many alerts there are.
    months = [r[0] for r in new.select("month").distinct().collect()]
    rows = new.select(*FRAUD_ALERTS.columns)
    if not months:
        return rows
    if reason is not None:
        marks = new.select("transaction_id", reason.alias("new_reason"))
        # Few transactions are alerted; the others are copied by the tasks that read them.
        may, rest = split_by_keys(ns.read("transactions", months), marks, "transaction_id")
        tx = may.join(marks, "transaction_id", "left")
        flagged = F.when(F.col("new_reason").isNotNull(), True).otherwise(F.col("is_flagged"))
        tx = tx.withColumns({"is_flagged": flagged, "reason": F.coalesce("new_reason", "reason")})
        tx = by_month("transactions", tx.select(*rest.columns))
        ns.replace_months("transactions", with_month("transactions", rest).unionByName(tx))
    ns.append("fraud_alerts", rows)
    return rows


def run_detection_job(
    ns: Namespace, run_ts: dt.datetime, mode: str = "intended", rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """One persisted detection run over the tables of a namespace; returns the alerts it added."""
    if mode not in ("intended", "as_written"):
        raise ValueError(f"unknown detection mode {mode!r}")
    pending = det.pending_transactions(ns.read("transactions"), ns.read("fraud_alerts"), rules)
    alerts = det.generate_alerts(pending, run_ts, rules, keep=("timestamp",))
    return record_alerts(ns, alerts, F.lit(rules.detection_reason) if mode == "intended" else None)


def run_location_job(ns: Namespace, run_ts: dt.datetime, rules: DetectionRules = DEFAULT_RULES) -> DataFrame:
    """Raise the missing alerts for location mismatches; returns the alerts added."""
    # The search deals rows out by customer and hour, so it gets only the columns that alerts are made of.
    tx = ns.read("transactions").select("transaction_id", "customer_id", "location", "amount", "timestamp")
    alerts = det.location_alerts(tx, ns.read("fraud_alerts"), run_ts, rules)
    return record_alerts(ns, alerts, F.col("description"))


def _distinct_tx(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """Transactions of a landing folder, one row per id.

    A row-local ``where`` is applied before the de-duplication shuffle, which
    is valid because repeated deliveries are identical rows.
    """
    tx = read_raw(spark, folder, "transactions")
    if where is not None:
        tx = tx.where(where)
    return one_per_key(tx, "transactions")


# -- folder-level jobs --------------------------------------------------------


def flag_on_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival flags from the amount rule, over each distinct transaction."""
    return det.flag_on_ingest(_distinct_tx(spark, folder))


def pending_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions above the threshold that have no alert."""
    large = above(F.col("amount"), DEFAULT_RULES.threshold)
    return det.pending_transactions(_distinct_tx(spark, folder, large), read_raw(spark, folder, "fraud_alerts"))


def mark_flagged(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the tables, rewrite the transactions with pending rows flagged, return what is stored."""
    ns = loaded(spark, folder, namespace, DETECTION_TABLES)
    ns.replace("transactions", det.mark_flagged(ns.read("transactions"), ns.read("fraud_alerts"), DEFAULT_RULES))
    return ns.read("transactions")


def run_detection(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the tables, run persisted detection, return the new alerts."""
    return run_detection_job(loaded(spark, folder, namespace, DETECTION_TABLES), RUN_TS, "intended")


def run_detection_as_written(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Detection that leaves transactions unchanged; returns the new alerts."""
    return run_detection_job(loaded(spark, folder, namespace, DETECTION_TABLES), RUN_TS, "as_written")


def raise_location_alerts(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the tables, alert transactions within an hour of another one elsewhere, return the new alerts."""
    return run_location_job(loaded(spark, folder, namespace, DETECTION_TABLES), RUN_TS)


def detect_and_list_alerts(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Run detection, then list every alert with transaction and customer, newest first."""
    ns = loaded(spark, folder, namespace, (*DETECTION_TABLES, "customers"))
    run_detection_job(ns, RUN_TS, "intended")
    return alert_details(*[ns.read(t) for t in ("fraud_alerts", "transactions", "customers")])


def severity_smoke_test(spark: SparkSession, folder: str, namespace: str = "fraud_smoke_test") -> DataFrame:
    """Rename customers from the lookup, add three probes, detect, list alerts.

    The probes are merged by id, so rerunning the test adds no second copy. The
    test has a namespace of its own, so it never touches live tables.
    """
    ns = loaded(spark, folder, namespace, (*DETECTION_TABLES, "customers", "accounts", "customer_devices"))
    lookup = read_table(spark, table_path(folder, IDENTITY_LOOKUP.name), IDENTITY_LOOKUP)
    ns.replace("customers", assign_identities(ns.read("customers"), lookup, SEED))
    probes = inject_probe_transactions(
        ns.read("accounts"), ns.read("customer_devices"), SEED, RUN_TS
    ).withColumn("_order", F.lit(0))
    merge_transactions(ns, probes, ["_order"])
    run_detection_job(ns, RUN_TS, "intended")
    return alert_details(*[ns.read(t) for t in ("fraud_alerts", "transactions", "customers")])


# -- the same results stated as DuckDB SQL over the raw tables ---------------

_TX_COLS = 'transaction_id, account_id, customer_id, device_id, amount, merchant, location, "timestamp"'

FLAG_ON_INGEST_SQL = f"""
SELECT {_TX_COLS}, amount > 4000 AS is_flagged,
       CASE WHEN amount > 4000 THEN 'High amount' END AS reason
FROM (SELECT DISTINCT * FROM account_transactions)"""

PENDING_TRANSACTIONS_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS}
SELECT * FROM pending"""

MARK_FLAGGED_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS}, {MARKED}
SELECT * FROM marked"""

NEW_ALERTS_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS}
SELECT * FROM new_alerts"""

# A transaction with another one by its customer elsewhere, at most an hour earlier.
LOCATION_ALERTS_SQL = """
WITH tx AS (SELECT DISTINCT * FROM account_transactions),
placed AS (SELECT * FROM tx WHERE customer_id IS NOT NULL AND location <> 'ONLINE'),
moved AS (
  SELECT * FROM placed t WHERE EXISTS (
    SELECT 1 FROM placed e
    WHERE e.customer_id = t.customer_id AND e.location <> t.location
      AND e."timestamp" BETWEEN t."timestamp" - INTERVAL 1 HOUR AND t."timestamp"))
SELECT transaction_id, CASE WHEN amount > 4000 THEN 'Critical' ELSE 'Moderate' END AS severity,
       CASE WHEN amount > 4000 THEN 'High amount + flagged location' ELSE 'Location mismatch' END AS description,
       TIMESTAMP '2026-01-05 02:00:00' AS created_at
FROM moved
WHERE transaction_id NOT IN (
  SELECT transaction_id FROM fraud_alerts
  WHERE transaction_id IS NOT NULL AND description IN ('High amount + flagged location', 'Location mismatch'))"""

_LISTING = """
SELECT a.alert_id, a.transaction_id, a.severity, a.description, a.created_at,
       c.customer_id, c.name AS customer_name, c.email AS customer_email, t.amount, t."timestamp"
FROM all_alerts a
JOIN {tx} t ON a.transaction_id = t.transaction_id
JOIN {cust} c ON t.customer_id = c.customer_id
ORDER BY a.created_at DESC NULLS LAST, a.alert_id"""

DETECT_AND_LIST_ALERTS_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS},
all_alerts AS (SELECT * FROM alerts UNION ALL SELECT * FROM new_alerts)
{_LISTING.format(tx="tx", cust="cust")}"""

# The smoke test: customers renamed from the lookup in seeded order, three
# probes on drawn accounts and devices, then detection over the result.
SMOKE_INPUTS = f"""
tx0 AS (SELECT DISTINCT * FROM account_transactions),
cust0 AS (SELECT DISTINCT * FROM customers),
acct AS (SELECT * FROM accounts),
links AS (SELECT DISTINCT * FROM customer_devices),
alerts AS (SELECT DISTINCT * FROM fraud_alerts),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {uniform("'42:identity:' || customer_id")}, customer_id) AS pos
  FROM cust0),
cust AS (
  SELECT r.customer_id, coalesce(l.name, r.name) AS name,
         CASE WHEN l.row_num IS NULL THEN r.email ELSE l.email END AS email, r.join_date, r.risk_score
  FROM ranked r LEFT JOIN identity_lookup l ON l.row_num = r.pos),
pool AS (
  SELECT account_id, customer_id,
         row_number() OVER (ORDER BY {uniform("'42:account:pool:' || account_id")}, account_id) - 1 AS idx
  FROM acct),
req AS (
  SELECT * FROM (VALUES (1, 5000.00::DECIMAL(12,2)), (2, 7000.00::DECIMAL(12,2)), (3, 9000.00::DECIMAL(12,2)))
    v(request_id, amount)),
req_acct AS (
  SELECT r.request_id, r.amount, p.account_id, p.customer_id
  FROM req r LEFT JOIN pool p
    ON p.idx = CAST(floor({uniform("'42:account:' || CAST(r.request_id AS VARCHAR)")}
                      * (SELECT count(*) FROM pool)) AS BIGINT)),
gpool AS (
  SELECT customer_id, device_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY {uniform("'42:device:pool:' || customer_id || ':' || device_id")}, device_id) - 1 AS idx,
         count(*) OVER (PARTITION BY customer_id) AS size
  FROM links),
probes AS (
  SELECT {uuid_of("'42:probe:' || CAST(r.request_id AS VARCHAR) || ':2026-01-05T02:00:00'")} AS transaction_id,
         r.account_id, r.customer_id, g.device_id, r.amount,
         'SeverityTestMerchant' AS merchant, 'SeverityCity' AS location,
         TIMESTAMP '2026-01-05 02:00:00' AS "timestamp", TRUE AS is_flagged,
         'Inserted for severity test' AS reason
  FROM req_acct r
  LEFT JOIN gpool g
    ON g.customer_id = r.customer_id
   AND g.idx = CAST(floor({uniform("'42:device:' || CAST(r.request_id AS VARCHAR)")} * g.size) AS BIGINT)),
tx AS (SELECT * FROM tx0 UNION ALL SELECT * FROM probes)"""

SEVERITY_SMOKE_TEST_SQL = f"""
WITH {SMOKE_INPUTS}, {PENDING_AND_NEW_ALERTS},
all_alerts AS (SELECT * FROM alerts UNION ALL SELECT * FROM new_alerts)
{_LISTING.format(tx="tx", cust="cust")}"""
