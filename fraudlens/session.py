"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins at
# run time: it turns a join into a broadcast when one side proves small and
# splits skewed partitions (one corporate customer holds about a tenth of all
# transactions). Timestamps have no zone, and the session zone is pinned so
# that date functions agree everywhere. Streaming de-duplication keeps every
# transaction id it has seen (late rows must still count), so its state lives
# in RocksDB on executor disk with incremental changelog checkpoints rather
# than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "fraudlens", **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
