"""Large tables are shuffled once when loaded, and not as a whole to find a few of their rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import quality
from fraudlens.operators.keys import split_by_keys, with_keys, without_keys
from fraudlens.plans import detection, graph, loading
from fraudlens.schema import TRANSACTIONS
from fraudlens.sources.catalog import Namespace, with_month
from fraudlens.sources.raw import open_tables
from fraudlens.streaming.jobs import detection_batch_writer


@pytest.fixture
def joins_shuffle(spark):
    """Joins as over large tables: neither side is small enough to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loading_shuffles_transactions_once(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    one = [(str(i % 90), None, None, None, None, "m", None, day + dt.timedelta(days=i % 90), None, None) for i in range(180)]
    spark.createDataFrame(one, TRANSACTIONS.schema).write.parquet(str(tmp_path / "t"))
    rows = with_month("transactions", loading.distinct_as_stored(spark.read.parquet(str(tmp_path / "t")), "transactions"))
    assert _plan(rows).count("Exchange") == 1
    assert rows.count() == 90


def test_keys_are_found_without_shuffling_the_rest(spark, joins_shuffle):
    rows = spark.range(10_000).select(F.when(F.col("id") > 4, F.col("id").cast("string")).alias("k"), "id")
    keys = rows.where("id % 1000 = 7").select("k")
    may, rest = split_by_keys(rows, keys, "k")
    assert may.count() + rest.count() == 10_000 and may.count() < 100
    assert "SortMergeJoin" not in _plan(rest)
    assert {r.id for r in with_keys(rows, keys, "k").collect()} == set(range(7, 10_000, 1000))
    assert without_keys(rows, keys, "k").count() == 9_990
    assert without_keys(rows, keys.where("false"), "k").count() == 10_000


class Watched(Namespace):
    """A namespace that remembers how the transactions last written to it were made."""

    def replace_months(self, table, rows):
        self.plan = _plan(rows)
        super().replace_months(table, rows)

    def append(self, table, rows):
        if table == "transactions":
            self.plan = _plan(rows)
        super().append(table, rows)


def test_unalerted_transactions_are_copied_where_they_lie(spark, ns, tiny, joins_shuffle):
    watched = Watched(spark, ns.name)
    loading.write_tables(watched, open_tables(spark, tiny), detection.DETECTION_TABLES)
    assert detection.run_detection_job(watched, detection.RUN_TS).count() > 0
    # One part of the union holds the rows that may be alerted, with a join; the other has no such join.
    assert "Union" in watched.plan and watched.plan.count("SortMergeJoin") == 1


def test_new_arrivals_are_not_shuffled_to_meet_stored_ones(spark, ns, tiny, joins_shuffle):
    watched = Watched(spark, ns.name)
    loading.create_tables(watched)
    quiet = open_tables(spark, tiny).transactions.where("amount < 100")
    detection_batch_writer(watched)(quiet, 0)
    assert "Union" in watched.plan and watched.plan.count("SortMergeJoin") == 1
    assert watched.read("transactions").count() == quiet.distinct().count() > 0


def test_location_search_gets_only_the_columns_it_needs(spark, ns, tiny, monkeypatch):
    seen = []
    search = det.location_mismatches
    monkeypatch.setattr(det, "location_mismatches", lambda tx: seen.extend(tx.columns) or search(tx))
    loading.write_tables(ns, open_tables(spark, tiny), detection.DETECTION_TABLES)
    detection.run_location_job(ns, detection.RUN_TS)
    assert seen and not {"account_id", "device_id", "merchant", "reason"} & set(seen)


def test_missing_references_shuffle_no_table_of_rows(spark, tiny, joins_shuffle):
    plan = quality.missing_references(open_tables(spark, tiny))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan


def test_graph_is_written_from_transactions_without_a_join_on_devices(spark, tiny, joins_shuffle):
    g = graph.graph_to_store(open_tables(spark, tiny))
    whole = graph.graph_of(open_tables(spark, tiny))
    for (label, df), (_, expected) in zip(g.elements(), whole.elements()):
        assert df.exceptAll(expected).isEmpty() and df.count() == expected.count(), label
    assert "LeftSemi" not in _plan(g.transaction) and "LeftSemi" not in _plan(g.alert)
