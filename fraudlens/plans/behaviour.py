"""Jobs on what customers did just before a transaction, and how late transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import behaviour
from fraudlens.schema import TRANSACTION_ARRIVALS
from fraudlens.sources.raw import one_per_key, read_raw


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_key(read_raw(spark, folder, "transactions"), "transactions")


def transaction_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """For each transaction, its customer's transactions in the 24 hours before, and whether the device is new."""
    return behaviour.transaction_velocity(_transactions(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How many transactions arrive how many minutes behind the stream, to choose a watermark."""
    return behaviour.arrival_lateness(_transactions(spark, folder), read_raw(spark, folder, TRANSACTION_ARRIVALS.name))


# -- the same results stated as DuckDB SQL over the raw tables ---------------

TRANSACTION_VELOCITY_SQL = """
WITH tx AS (SELECT DISTINCT * FROM account_transactions)
SELECT t.transaction_id, t.customer_id,
       CASE WHEN t.customer_id IS NOT NULL THEN count(*) FILTER (e."timestamp" >= t."timestamp" - INTERVAL 24 HOUR) END
         AS transactions_24h,
       CASE WHEN t.customer_id IS NOT NULL THEN CAST(coalesce(
         sum(e.amount) FILTER (e."timestamp" >= t."timestamp" - INTERVAL 24 HOUR), 0) AS DECIMAL(22,2)) END AS amount_24h,
       CASE WHEN t.customer_id IS NOT NULL AND t.device_id IS NOT NULL
            THEN count(e.transaction_id) > 0 AND count(*) FILTER (e.device_id = t.device_id) = 0 END AS new_device
FROM tx t LEFT JOIN tx e ON e.customer_id = t.customer_id AND e."timestamp" < t."timestamp"
GROUP BY t.transaction_id, t.customer_id, t.device_id, t."timestamp\""""

ARRIVAL_LATENESS_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, "timestamp" AS event FROM account_transactions),
arrived AS (
  SELECT transaction_id, min(received_at) AS came FROM transaction_arrivals
  WHERE received_at IS NOT NULL GROUP BY transaction_id),
ahead AS (
  SELECT event, max(event) OVER (ORDER BY came RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
  FROM tx JOIN arrived USING (transaction_id)),
late AS (
  SELECT CAST(ceil(greatest(0, coalesce(epoch_us(latest) - epoch_us(event), 0)) / 60000000.0) AS BIGINT) AS minutes_late,
         count(*) AS transactions
  FROM ahead GROUP BY 1)
SELECT minutes_late, transactions,
       CAST(coalesce(sum(transactions) OVER (
         ORDER BY minutes_late DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS too_late
FROM late"""
