"""Jobs on customers: rings of shared devices, suspicion scores, merging duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import email_key
from fraudlens.operators import rings
from fraudlens.plans.loading import loaded
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace, month_of
from fraudlens.sources.raw import FraudTables, open_tables
from fraudlens.sources.shared import stored

MERGED_TABLE = "merged_customers"
RING_MEMBERS_TABLE = "ring_members"


def _uses(db: FraudTables) -> DataFrame:
    return stored(rings.device_uses(db.customers, db.devices, db.customer_devices), "device-uses")


def fraud_rings(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Groups of customers connected through shared devices; their members go to the table ``ring_members``."""
    db = open_tables(spark, folder).distinct()
    uses, ns = _uses(db), Namespace(spark, namespace)
    ns.replace(RING_MEMBERS_TABLE, rings.ring_members(uses))
    return rings.fraud_rings(ns.read(RING_MEMBERS_TABLE), uses, db.transactions, db.fraud_alerts)


def suspicion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer by their own alerts and those of customers connected through devices."""
    db = open_tables(spark, folder).distinct()
    return rings.suspicion_scores(db.customers, _uses(db), db.transactions, db.fraud_alerts)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_customer_id`` of customers whose e-mail an earlier customer has.

    E-mails are compared in lower case without trailing blanks; missing and blank
    ones match nobody. Of each group the customer with the earliest join date
    is kept, then the one with the smallest id.
    """
    keyed = customers.select("customer_id", "join_date", email_key(F.col("email")).alias("key")).where("key <> ''")
    kept = keyed.groupBy("key").agg(F.min(F.struct("join_date", "customer_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    pairs = keyed.join(kept, "key").select("customer_id", F.col("kept.customer_id").alias("kept_customer_id"))
    return pairs.where("customer_id <> kept_customer_id")


def merge_duplicates(ns: Namespace) -> DataFrame:
    """Merge customers who share an e-mail, in all tables of a namespace that name customers.

    Returns one row for each customer merged away, with the accounts, device
    links and transactions that they had. The table ``merged_customers`` keeps
    these rows of all runs. They are written first and ``customers`` last: as long
    as a duplicate is still there, the next run finds it, takes its counts from
    that table and finishes what is missing.
    """
    merged = stored(duplicate_customers(ns.read("customers")), "duplicates")
    accounts, links, tx = (ns.read(t) for t in ("accounts", "customer_devices", "transactions"))
    counts = merged
    for name, rows in (("accounts", accounts), ("devices", links), ("transactions", tx)):
        owned = rows.join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias(name))
        counts = counts.join(owned, "customer_id", "left").na.fill(0, [name])
    ns.create(MERGED_TABLE, counts.schema)
    ns.append(MERGED_TABLE, stored(counts.join(ns.read(MERGED_TABLE), ["customer_id", "kept_customer_id"], "left_anti"), "merged"))
    report = stored(ns.read(MERGED_TABLE).join(merged, ["customer_id", "kept_customer_id"], "left_semi"), "merge-report")
    if merged.isEmpty():
        return report

    def moved(rows: DataFrame) -> DataFrame:
        kept = rows.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
        return kept.select(*rows.columns)

    ns.replace("accounts", moved(accounts))
    ns.replace("customer_devices", moved(links).distinct())
    # Only months in which a merged customer has transactions change; there is one value for each.
    months = tx.join(merged, "customer_id", "left_semi").select(month_of(F.col("timestamp"))).distinct().collect()
    if months:
        ns.replace_months("transactions", moved(ns.read("transactions", [m[0] for m in months])))
    ns.replace("customers", ns.read("customers").join(merged, "customer_id", "left_anti"))
    return report


def merge_duplicate_customers(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the tables, merge customers who share an e-mail, and report those merged away."""
    ns = loaded(spark, folder, namespace, ("customers", "accounts", "customer_devices", "transactions"))
    if ns.exists(MERGED_TABLE):  # counts of tables that the load has just replaced
        ns.replace(MERGED_TABLE, ns.read(MERGED_TABLE).limit(0))
    return merge_duplicates(ns)


# -- the same results stated as DuckDB SQL over the raw tables ---------------

FRAUD_RINGS_SQL = """
WITH RECURSIVE tx AS (SELECT DISTINCT * FROM account_transactions),
uses AS (
  SELECT DISTINCT customer_id, device_id FROM customer_devices
  WHERE customer_id IN (SELECT customer_id FROM customers) AND device_id IN (SELECT device_id FROM devices)),
near AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM uses a JOIN uses b USING (device_id)),
reach AS (SELECT one, other FROM near UNION SELECT r.one, n.other FROM reach r JOIN near n ON r.other = n.one),
members AS (SELECT one AS customer_id, min(other) AS ring_id, count(*) AS customers FROM reach GROUP BY one HAVING count(*) > 1),
owned AS (SELECT DISTINCT ring_id, customers, device_id FROM members JOIN uses USING (customer_id)),
alerted AS (
  SELECT device_id, count(*) AS n, sum(amount) AS amount FROM tx
  WHERE transaction_id IN (SELECT transaction_id FROM fraud_alerts) GROUP BY device_id)
SELECT ring_id, customers, count(*) AS devices, CAST(coalesce(sum(n), 0) AS BIGINT) AS alerted_transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS alerted_amount
FROM owned LEFT JOIN alerted USING (device_id)
GROUP BY ring_id, customers"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH keyed AS (
  SELECT DISTINCT customer_id, join_date, lower(rtrim(email)) AS key FROM customers WHERE rtrim(email) <> ''),
ranked AS (
  SELECT customer_id, first_value(customer_id) OVER (PARTITION BY key ORDER BY join_date, customer_id) AS kept_customer_id
  FROM keyed)
SELECT customer_id, kept_customer_id,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = r.customer_id) AS accounts,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_devices) d WHERE d.customer_id = r.customer_id) AS devices,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account_transactions) t WHERE t.customer_id = r.customer_id) AS transactions
FROM ranked r WHERE customer_id <> kept_customer_id"""
