"""Streaming detection and streaming reports.

Transactions and alerts arrive as Parquet files in a landing folder and are
read in stored (arrival) order. Each micro-batch is written to catalog tables by
``foreachBatch``.

When a query restarts, Spark may replay its last batch, and a new checkpoint
starts from the first file again. Both are harmless, because no write depends
on batch numbers: a transaction is inserted only if its id is not stored yet,
an alert is raised only if its transaction has none, and a report replaces the
one before.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.config import DEFAULT_RULES, DetectionRules
from fraudlens.operators import detection as det
from fraudlens.operators import reports as rep
from fraudlens.operators.keys import without_keys
from fraudlens.plans.detection import record_alerts
from fraudlens.schema import SPECS, TRANSACTIONS
from fraudlens.sources.catalog import Namespace, month_of
from fraudlens.sources.raw import read_raw, table_path
from fraudlens.sources.shared import shared_root

HEATMAP_TABLE = "stream_heatmap"
WEEKLY_TABLE = "stream_alerts_per_week"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one table, read with its declared schema.

    ``path`` is a landing folder, or a single Parquet file (streamed from its
    folder with a file-name filter).
    """
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def detection_batch_writer(
    ns: Namespace, rules: DetectionRules = DEFAULT_RULES, clock: Callable[[], dt.datetime] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of streaming detection.

    New transactions of a batch are inserted; then those of the batch that are
    above the threshold and have no alert get one and are flagged. Writing a
    batch again, whole or after a stop between the writes, adds what is missing.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is used several times; without this its source would be read for each.
        batch = batch.dropDuplicates(["transaction_id"]).persist()
        try:
            months = [r[0] for r in batch.select(month_of(F.col("timestamp"))).distinct().collect()]
            known = ns.read("transactions", months).select("transaction_id")
            ns.append("transactions", without_keys(batch, known, "transaction_id"))
            pending = det.pending_transactions(batch, ns.read("fraud_alerts"), rules)
            record_alerts(ns, det.generate_alerts(pending, clock(), rules, keep=("timestamp",)), F.lit(rules.detection_reason))
        finally:
            batch.unpersist()

    return write


def start_detection_stream(
    spark: SparkSession,
    source: str,
    ns: Namespace,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rules: DetectionRules = DEFAULT_RULES,
    clock: Callable[[], dt.datetime] | None = None,
) -> StreamingQuery:
    """Start streaming detection from a landing folder into the tables of a namespace."""
    arriving = read_stream(spark, source, "transactions", max_files_per_trigger)
    return _start(arriving, detection_batch_writer(ns, rules, clock), checkpoint, available_now, "append")


def _report_writer(ns: Namespace, table: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: ns.replace(table, batch)


def start_heatmap_stream(
    spark: SparkSession,
    source: str,
    ns: Namespace,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the flagged-transaction heatmap current as transactions arrive.

    A transaction delivered twice counts once, however late the repeat, so the
    ids of flagged ones stay in the stream's state; copies share their flag. At
    scale use the RocksDB state store, which keeps them on executor disk.
    """
    flagged = read_stream(spark, source, "transactions", max_files_per_trigger).where("is_flagged")
    heatmap = rep.suspicious_activity_heatmap(flagged.dropDuplicates(["transaction_id"]))
    return _start(heatmap, _report_writer(ns, HEATMAP_TABLE), checkpoint, available_now, "complete")


def start_weekly_alerts_stream(
    spark: SparkSession,
    source: str,
    ns: Namespace,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    week_start: str = "sunday",
) -> StreamingQuery:
    """Keep the alert count per year and week current as alerts are written."""
    weekly = rep.alerts_per_week(read_stream(spark, source, "fraud_alerts", max_files_per_trigger), week_start)
    return _start(weekly, _report_writer(ns, WEEKLY_TABLE), checkpoint, available_now, "complete")


# -- folder-level jobs --------------------------------------------------------


def detect_alerts_stream(spark: SparkSession, folder: str, namespace: str = "fraud_stream") -> DataFrame:
    """Stream the landing transactions through detection; return the alerts raised.

    The tables start with the alerts raised before the stream and without
    transactions.
    """
    ns = Namespace(spark, namespace)
    before = read_raw(spark, folder, "fraud_alerts")
    ns.replace("fraud_alerts", before)
    ns.replace("transactions", spark.createDataFrame([], TRANSACTIONS.schema))
    source = table_path(folder, TRANSACTIONS.raw_name)
    start_detection_stream(spark, source, ns, shared_root(spark, "detect_alerts_stream")).awaitTermination()
    return ns.read("fraud_alerts").join(before.select("alert_id"), "alert_id", "left_anti")


def suspicious_heatmap_stream(spark: SparkSession, folder: str, namespace: str = "fraud_stream") -> DataFrame:
    """Stream the landing transactions into the heatmap; return its final state."""
    ns = Namespace(spark, namespace)
    source = table_path(folder, TRANSACTIONS.raw_name)
    start_heatmap_stream(spark, source, ns, shared_root(spark, "suspicious_heatmap_stream")).awaitTermination()
    return ns.read(HEATMAP_TABLE)


def alerts_per_week_stream(spark: SparkSession, folder: str, namespace: str = "fraud_stream") -> DataFrame:
    """Stream the alerts into the weekly counts; return their final state."""
    ns = Namespace(spark, namespace)
    source = table_path(folder, "fraud_alerts")
    start_weekly_alerts_stream(spark, source, ns, shared_root(spark, "alerts_per_week_stream")).awaitTermination()
    return ns.read(WEEKLY_TABLE)


# -- the same results stated as DuckDB SQL over the raw tables ---------------

# The final state of the two streamed reports equals their batch versions.
SUSPICIOUS_HEATMAP_STREAM_SQL = """
SELECT merchant, location, count(*) AS flagged_count
FROM (SELECT DISTINCT * FROM account_transactions)
WHERE is_flagged
GROUP BY merchant, location"""

ALERTS_PER_WEEK_STREAM_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year,
       CAST(floor((dayofyear(created_at) + dayofweek(date_trunc('year', created_at)) - 1) / 7) + 1 AS INTEGER)
         AS week,
       count(*) AS total_alerts
FROM fraud_alerts
GROUP BY 1, 2"""
