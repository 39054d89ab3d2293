"""Streaming jobs: restarts from the checkpoint lose and double nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import reports as rep
from fraudlens.schema import TRANSACTIONS
from fraudlens.sources.catalog import Namespace
from fraudlens.sources.raw import open_tables, read_raw, table_path
from fraudlens.sources.shared import shared_root
from fraudlens.streaming import jobs as streams


def _landing_files(folder: str, table: str, parts: int) -> list[str]:
    """Cut a raw table into ``parts`` files in stored order, as arrival batches."""
    data = pq.read_table(table_path(folder, table))
    out = tempfile.mkdtemp(prefix="landing-src-", dir="/tmp")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"batch-{i:04d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _deliver(paths: list[str], landing: str) -> None:
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def _start_tables(ns, folder) -> None:
    """Alerts raised before the stream, and no transactions yet."""
    ns.replace("fraud_alerts", read_raw(ns.spark, folder, "fraud_alerts"))
    ns.replace("transactions", ns.spark.createDataFrame([], TRANSACTIONS.schema))


def _raised(ns, folder) -> list[str]:
    """Transactions of the alerts that the stream has raised, one for each alert."""
    before = read_raw(ns.spark, folder, "fraud_alerts")
    return sorted(r.transaction_id for r in ns.read("fraud_alerts").join(before, "alert_id", "left_anti").collect())


def _pending(spark, folder) -> list[str]:
    db = open_tables(spark, folder).distinct()
    return sorted(r.transaction_id for r in det.pending_transactions(db.transactions, db.fraud_alerts).collect())


def test_detection_stream_restart_raises_each_alert_once(spark, tiny, landing, ns):
    files = _landing_files(tiny, "account_transactions", 4)
    _start_tables(ns, tiny)
    checkpoint = shared_root(spark, "stream_test")
    _deliver(files[:2], landing)
    streams.start_detection_stream(spark, landing, ns, checkpoint, max_files_per_trigger=1).awaitTermination()
    half = len(_raised(ns, tiny))
    _deliver(files[2:], landing)
    streams.start_detection_stream(spark, landing, ns, checkpoint, max_files_per_trigger=1).awaitTermination()

    expected = _pending(spark, tiny)
    assert expected and half <= len(expected)
    assert _raised(ns, tiny) == expected
    # The stream also stored every transaction once, with alerted ones flagged.
    stored = ns.read("transactions")
    assert stored.count() == open_tables(spark, tiny).distinct().transactions.count()
    assert stored.where(F.col("transaction_id").isin(expected)).where("is_flagged").count() == len(expected)


def test_a_replayed_batch_adds_nothing(spark, tiny, ns):
    _start_tables(ns, tiny)
    batch = open_tables(spark, tiny).transactions
    write = streams.detection_batch_writer(ns)
    write(batch, 7)
    before = {t: Counter(map(tuple, ns.read(t).collect())) for t in ("transactions", "fraud_alerts")}
    write(batch, 7)
    assert {t: Counter(map(tuple, ns.read(t).collect())) for t in before} == before


def test_new_checkpoint_at_an_old_path_raises_only_missing_alerts(spark, tiny, ns):
    """Batch numbers start again at 0; transactions that came meanwhile still get their alerts."""
    _start_tables(ns, tiny)
    first, second = _landing_files(tiny, "account_transactions", 2)
    write = streams.detection_batch_writer(ns)
    write(spark.read.schema(TRANSACTIONS.schema).parquet(first), 0)
    write(spark.read.schema(TRANSACTIONS.schema).parquet(first, second), 0)
    assert _raised(ns, tiny) == _pending(spark, tiny)


class _StopsOnce(Namespace):
    """A namespace whose process ends once, right after a write to ``table``."""

    table = ""

    def _stop(self, table):
        if table == self.table:
            self.table = ""
            raise RuntimeError("stopped after the write")

    def append(self, table, rows):
        super().append(table, rows)
        self._stop(table)

    def replace(self, table, rows):
        super().replace(table, rows)
        self._stop(table)


@pytest.mark.parametrize("table", ["transactions", "fraud_alerts", streams.HEATMAP_TABLE, streams.WEEKLY_TABLE])
def test_restart_after_a_stop_between_write_and_commit(spark, tiny, ns, table):
    start, source, result = {
        streams.HEATMAP_TABLE: (streams.start_heatmap_stream, "account_transactions", rep.suspicious_activity_heatmap),
        streams.WEEKLY_TABLE: (streams.start_weekly_alerts_stream, "fraud_alerts", rep.alerts_per_week),
    }.get(table, (streams.start_detection_stream, "account_transactions", None))
    if result is None:
        _start_tables(ns, tiny)
    stopping, checkpoint = _StopsOnce(spark, ns.name), shared_root(spark, "stop_test")
    stopping.table = table
    with pytest.raises(Exception):
        start(spark, table_path(tiny, source), stopping, checkpoint).awaitTermination()
    start(spark, table_path(tiny, source), stopping, checkpoint).awaitTermination()
    if result is None:
        assert _raised(ns, tiny) == _pending(spark, tiny)
    else:
        db = open_tables(spark, tiny).distinct()
        batch = result(db.fraud_alerts if source == "fraud_alerts" else db.transactions)
        assert Counter(map(tuple, ns.read(table).collect())) == Counter(map(tuple, batch.collect()))


@pytest.mark.parametrize("table", [streams.HEATMAP_TABLE, streams.WEEKLY_TABLE])
def test_report_stream_restart_matches_the_batch_report(spark, tiny, landing, ns, table):
    start, source, report = {
        streams.HEATMAP_TABLE: (streams.start_heatmap_stream, "account_transactions", rep.suspicious_activity_heatmap),
        streams.WEEKLY_TABLE: (streams.start_weekly_alerts_stream, "fraud_alerts", rep.alerts_per_week),
    }[table]
    checkpoint = shared_root(spark, "report_stream_test")
    for path in _landing_files(tiny, source, 2):
        _deliver([path], landing)
        start(spark, landing, ns, checkpoint, 1).awaitTermination()
    db = open_tables(spark, tiny).distinct()
    batch = report(db.fraud_alerts if source == "fraud_alerts" else db.transactions)
    assert Counter(map(tuple, ns.read(table).collect())) == Counter(map(tuple, batch.collect()))
