"""Random-maintenance and synthetic-data jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import synthetic as syn
from fraudlens.plans.defaults import RUN_TS, SEED
from fraudlens.plans.detection import SMOKE_INPUTS
from fraudlens.plans.sql_parts import uniform, uuid_of
from fraudlens.schema import IDENTITY_LOOKUP
from fraudlens.sources.raw import open_tables, read_table, table_path


def _db(spark: SparkSession, folder: str):
    return open_tables(spark, folder).distinct()


def pseudonymize_customers(spark: SparkSession, folder: str) -> DataFrame:
    return syn.pseudonymize_customers(_db(spark, folder).customers, SEED)


def provision_accounts(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return syn.provision_accounts(db.customers, db.accounts, SEED)


def assign_devices(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return syn.assign_devices(db.devices, db.customers, SEED)


def _requests(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "request_id")


def draw_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One draw per account row (n = number of accounts), with replacement."""
    accounts = _db(spark, folder).accounts
    return syn.draw_accounts(accounts, _requests(spark, accounts.count()), SEED)


def draw_device_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return syn.draw_device_per_customer(db.customers, db.customer_devices, SEED)


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic batch as large as the account table, on drawn accounts and devices."""
    db = _db(spark, folder)
    n = db.accounts.count()
    return syn.generate_transactions(db.accounts, db.customer_devices, _requests(spark, n), SEED, RUN_TS)


def assign_identities(spark: SparkSession, folder: str) -> DataFrame:
    lookup = read_table(spark, table_path(folder, IDENTITY_LOOKUP.name), IDENTITY_LOOKUP)
    return syn.assign_identities(_db(spark, folder).customers, lookup, SEED)


def inject_probe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return syn.inject_probe_transactions(db.accounts, db.customer_devices, SEED, RUN_TS)


# -- the same results stated as DuckDB SQL over the raw tables ---------------


def _u(key: str) -> str:
    return uniform(key)


_ACCOUNT_POOL = f"""
pool AS (
  SELECT account_id, customer_id,
         row_number() OVER (ORDER BY {_u("'42:account:pool:' || account_id")}, account_id) - 1 AS idx
  FROM accounts)"""

_DEVICE_POOL = f"""
gpool AS (
  SELECT customer_id, device_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY {_u("'42:device:pool:' || customer_id || ':' || device_id")}, device_id) - 1
           AS idx,
         count(*) OVER (PARTITION BY customer_id) AS size
  FROM (SELECT DISTINCT customer_id, device_id FROM customer_devices))"""

_REQUESTS = """
req AS (SELECT range + 1 AS request_id FROM range((SELECT count(*) FROM accounts)))"""

_DRAWN_ACCOUNTS = f"""
req_acct AS (
  SELECT r.request_id, p.account_id, p.customer_id
  FROM req r LEFT JOIN pool p
    ON p.idx = CAST(floor({_u("'42:account:' || CAST(r.request_id AS VARCHAR)")}
                      * (SELECT count(*) FROM pool)) AS BIGINT))"""

PSEUDONYMIZE_CUSTOMERS_SQL = """
SELECT customer_id,
       CASE WHEN name ILIKE 'Customer_%'
            THEN 'AutoName_' || substr(upper(md5('42:pseudonym:name:' || customer_id)), 1, 8)
            ELSE name END AS name,
       CASE WHEN name ILIKE 'Customer_%'
            THEN substr(upper(md5('42:pseudonym:email:' || customer_id)), 1, 8) || '@example.uk'
            ELSE email END AS email,
       join_date, risk_score
FROM (SELECT DISTINCT * FROM customers)"""

PROVISION_ACCOUNTS_SQL = f"""
SELECT {uuid_of("'42:account:' || customer_id")} AS account_id, customer_id,
       CASE WHEN {_u("'42:account_type:' || customer_id")} < 0.5 THEN 'Savings' ELSE 'Checking' END
         AS account_type,
       CAST(round({_u("'42:balance:' || customer_id")} * 9000 + 1000, 2) AS DECIMAL(12,2)) AS balance
FROM (SELECT DISTINCT customer_id FROM customers)
WHERE customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)"""

ASSIGN_DEVICES_SQL = f"""
WITH pool AS (
  SELECT customer_id,
         row_number() OVER (ORDER BY {_u("'42:owner:pool:' || customer_id")}, customer_id) - 1 AS idx
  FROM (SELECT DISTINCT customer_id FROM customers))
SELECT p.customer_id, d.device_id
FROM devices d LEFT JOIN pool p
  ON p.idx = CAST(floor({_u("'42:owner:' || d.device_id")} * (SELECT count(*) FROM pool)) AS BIGINT)"""

DRAW_ACCOUNTS_SQL = f"""
WITH {_ACCOUNT_POOL}, {_REQUESTS}, {_DRAWN_ACCOUNTS}
SELECT * FROM req_acct"""

DRAW_DEVICE_PER_CUSTOMER_SQL = f"""
WITH {_DEVICE_POOL}, c AS (SELECT DISTINCT customer_id FROM customers)
SELECT c.customer_id, g.device_id
FROM c LEFT JOIN gpool g
  ON g.customer_id = c.customer_id
 AND g.idx = CAST(floor({_u("'42:device:' || c.customer_id")} * g.size) AS BIGINT)"""

GENERATE_TRANSACTIONS_SQL = f"""
WITH {_ACCOUNT_POOL}, {_REQUESTS}, {_DRAWN_ACCOUNTS}, {_DEVICE_POOL},
drawn AS (
  SELECT r.request_id, CAST(r.request_id AS VARCHAR) AS rid, r.account_id, r.customer_id, g.device_id
  FROM req_acct r LEFT JOIN gpool g
    ON g.customer_id = r.customer_id
   AND g.idx = CAST(floor({_u("'42:device:' || CAST(r.request_id AS VARCHAR)")} * g.size) AS BIGINT)),
t AS (
  SELECT {uuid_of("'42:transaction:' || rid")} AS transaction_id, account_id, customer_id, device_id,
         CAST(round({_u("'42:amount:' || rid")} * 6000 + 100, 2) AS DECIMAL(12,2)) AS amount,
         ['Amazon', 'eBay', 'Walmart', 'Target'][CAST(floor({_u("'42:merchant:' || rid")} * 4) AS INTEGER) + 1]
           AS merchant,
         ['NY', 'CA', 'TX', 'FL'][CAST(floor({_u("'42:location:' || rid")} * 4) AS INTEGER) + 1] AS location,
         TIMESTAMP '2026-01-05 02:00:00' - to_days(CAST(floor({_u("'42:age:' || rid")} * 30) AS INTEGER))
           AS "timestamp"
  FROM drawn)
SELECT transaction_id, account_id, customer_id, device_id, amount, merchant, location, "timestamp",
       amount > 4000 AS is_flagged, CASE WHEN amount > 4000 THEN 'High amount' END AS reason
FROM t"""

ASSIGN_IDENTITIES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY {_u("'42:identity:' || customer_id")}, customer_id) AS pos
  FROM (SELECT DISTINCT * FROM customers))
SELECT r.customer_id,
       CASE WHEN l.row_num IS NULL THEN r.name ELSE l.name END AS name,
       CASE WHEN l.row_num IS NULL THEN r.email ELSE l.email END AS email,
       r.join_date, r.risk_score
FROM r LEFT JOIN identity_lookup l ON l.row_num = r.pos"""

INJECT_PROBE_TRANSACTIONS_SQL = f"""
WITH {SMOKE_INPUTS}
SELECT * FROM probes"""
