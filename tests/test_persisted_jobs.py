"""Jobs on catalog tables: reruns change nothing and interrupted runs complete."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import graph as gr
from fraudlens.plans import customers, daily, loading
from fraudlens.plans import detection as det_jobs
from fraudlens.plans import graph as graph_jobs
from fraudlens.plans import reports as report_jobs
from fraudlens.sources.catalog import MONTH, Namespace
from fraudlens.sources.raw import distinct_rows, open_tables, table_path

RUN_TS = dt.datetime(2026, 1, 5, 2, 0, 0)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _ids(df):
    return sorted(r.transaction_id for r in df.select("transaction_id").collect())


class Stopped(Exception):
    """A run's process has ended."""


class StoppingNamespace(Namespace):
    """A namespace whose process ends just before its write number ``stop``, counted from 0."""

    stop = None

    def _step(self):
        if self.stop is not None:
            self.stop -= 1
            if self.stop < 0:
                self.stop = None
                raise Stopped

    def replace(self, table, rows):
        self._step()
        super().replace(table, rows)

    def replace_months(self, table, rows):
        self._step()
        super().replace_months(table, rows)

    def append(self, table, rows):
        self._step()
        super().append(table, rows)


def _loaded(ns, folder, tables=None) -> StoppingNamespace:
    loading.write_tables(ns, open_tables(ns.spark, folder), tables)
    return StoppingNamespace(ns.spark, ns.name)


def test_a_table_can_be_read_replaced_and_appended(ns):
    one = ns.spark.createDataFrame([("a", 1)], "k STRING, v INT")
    two = ns.spark.createDataFrame([("b", 2)], "k STRING, v INT")
    ns.replace("t", one)
    ns.append("t", two)
    assert _rows(ns.read("t")) == _rows(one.union(two))
    ns.replace("t", ns.read("t").where("v = 2"))
    assert _rows(ns.read("t")) == _rows(two)


def test_tables_of_others_are_never_replaced(ns):
    ns.spark.sql(f"CREATE TABLE {ns.full_name('customers')} (mine INT) USING parquet")
    ns.spark.sql(f"CREATE VIEW {ns.full_name('devices')} AS SELECT 1 AS mine")
    for name in ("customers", "devices"):
        with pytest.raises(RuntimeError):
            ns.replace(name, ns.spark.range(3))
        assert ns.spark.table(ns.full_name(name)).columns == ["mine"]


def test_only_the_months_given_are_replaced(ns, tiny):
    tx = open_tables(ns.spark, tiny).distinct().transactions
    ns.replace("transactions", tx)
    undated = tx.limit(1).withColumns({"transaction_id": F.lit("undated"), "timestamp": F.lit(None).cast("timestamp_ntz")})
    ns.append("transactions", undated)
    march = ns.read("transactions", ["2024-03"])
    others = ns.spark.table(ns.full_name("transactions")).where(F.col(MONTH) != "2024-03")
    before = _rows(others)
    assert march.count() > 1 and _ids(ns.read("transactions", ["none"])) == ["undated"]
    ns.replace_months("transactions", march.limit(1))
    assert ns.read("transactions", ["2024-03"]).count() == 1
    assert _rows(ns.spark.table(ns.full_name("transactions")).where(F.col(MONTH) != "2024-03")) == before


def test_rows_of_a_replaced_month_never_come_back(ns, tiny):
    tx = open_tables(ns.spark, tiny).distinct().transactions
    nothing = tx.limit(0)
    ns.replace("transactions", nothing)
    for _ in range(2):
        ns.append("transactions", tx)
        assert ns.read("transactions").count() == tx.count()
        ns.replace("transactions", nothing)
        assert ns.read("transactions").count() == 0


def test_detection_shows_in_the_loaded_tables_and_runs_once(spark, tiny):
    loading.load_fraud_tables(spark, tiny)
    ns = Namespace(spark)
    db = open_tables(spark, tiny).distinct()
    expected = _rows(det.mark_flagged(db.transactions, db.fraud_alerts))
    new = det_jobs.run_detection_job(ns, RUN_TS)
    assert new.count() > 0
    assert _rows(spark.sql("SELECT * FROM fraud.transactions").drop(MONTH)) == expected
    assert spark.table("fraud.fraud_alerts").count() == db.fraud_alerts.count() + new.count()
    assert det_jobs.run_detection_job(ns, RUN_TS).count() == 0
    assert _rows(ns.read("transactions")) == expected


@pytest.mark.parametrize("job", [det_jobs.run_detection_job, det_jobs.run_location_job])
def test_alert_runs_complete_after_a_stop_between_the_writes(ns, odd, job):
    ns = _loaded(ns, odd, det_jobs.DETECTION_TABLES)
    before = ns.read("transactions").count()
    for stop in (0, 1):
        ns.stop = stop
        with pytest.raises(Stopped):
            job(ns, RUN_TS)
    raised = job(ns, RUN_TS)
    expected = {r.transaction_id: r for r in raised.collect()}
    assert expected and len(expected) == raised.count()
    assert job(ns, RUN_TS).count() == 0
    alerts = ns.read("fraud_alerts")
    assert alerts.groupBy("alert_id").count().where("count > 1").count() == 0
    flagged = {r.transaction_id: r for r in ns.read("transactions").collect() if r.transaction_id in expected}
    assert flagged.keys() == expected.keys() and all(r.is_flagged for r in flagged.values())
    if job is det_jobs.run_location_job:
        assert all(flagged[i].reason == r.description for i, r in expected.items())
    assert ns.read("transactions").count() == before


def test_as_written_run_leaves_transactions(ns, tiny):
    ns = _loaded(ns, tiny, det_jobs.DETECTION_TABLES)
    before = _rows(ns.read("transactions"))
    assert det_jobs.run_detection_job(ns, RUN_TS, "as_written").count() > 0
    assert _rows(ns.read("transactions")) == before


def test_alert_ids_are_unique_and_unlike_existing(ns, tiny):
    ns = _loaded(ns, tiny, det_jobs.DETECTION_TABLES)
    old_ids = {r.alert_id for r in ns.read("fraud_alerts").collect()}
    new_ids = [r.alert_id for r in det_jobs.run_detection_job(ns, RUN_TS).collect()]
    assert len(set(new_ids)) == len(new_ids)
    assert not old_ids & set(new_ids)


def test_a_stopped_load_leaves_every_table_whole(ns, tiny, odd):
    ns = _loaded(ns, tiny)
    first = {s: _rows(df) for s, df in loading.catalog_tables(ns).items()}
    ns.stop = 2
    with pytest.raises(Stopped):
        loading.load_tables(ns, open_tables(ns.spark, odd))
    now = {s: _rows(df) for s, df in loading.catalog_tables(ns).items()}
    assert [now[s] == first[s] for s in first] == [False, False, True, True, True, True]
    counts = _rows(loading.load_tables(ns, open_tables(ns.spark, tiny)))
    assert counts == _rows(loading.load_tables(ns, open_tables(ns.spark, tiny)))
    assert {s: _rows(df) for s, df in loading.catalog_tables(ns).items()} == first


def test_merge_over_stored_months_keeps_one_row_per_id(ns, tiny):
    loading.create_tables(ns)
    batch = loading.read_arrivals(ns.spark, table_path(tiny, "account_transactions"))
    order = ["_file", "_row_index"]
    loading.merge_transactions(ns, batch.where(F.month("timestamp") % 2 == 0), order)
    loading.merge_transactions(ns, batch, order)
    ids = _ids(ns.read("transactions"))
    assert len(ids) == len(set(ids))
    assert set(ids) == set(_ids(batch))
    assert loading.merge_transactions(ns, batch, order).count() == 0
    assert _ids(ns.read("transactions")) == ids


def test_upsert_twice_inserts_nothing(ns, tiny):
    ns.replace("customers", open_tables(ns.spark, tiny).distinct().customers)
    signups = loading.read_signups(ns.spark, tiny)
    once = loading.upsert_signups(ns, signups).count()
    assert once == loading.upsert_signups(ns, signups).count()
    assert ns.read("signup_quarantine").count() == signups.where(F.col("email").isNull()).count()


def test_strict_load_fails_on_violations(ns, tiny):
    with pytest.raises(ValueError):
        loading.strict_load(ns, open_tables(ns.spark, tiny), strict=True)
    assert ns.read("quarantine").count() > 0
    assert not ns.exists("customers")


def test_lenient_load_writes_only_clean_rows(ns, tiny):
    report = loading.strict_load(ns, open_tables(ns.spark, tiny), strict=False)
    bad = {(r.table_name, r.row_key) for r in report.collect()}
    loaded = {("transactions", r.transaction_id) for r in ns.read("transactions").collect()}
    assert loaded and not bad & loaded


def test_graph_rebuild_replaces(ns, tiny):
    g = graph_jobs.graph_of(open_tables(ns.spark, tiny).distinct())
    first = _rows(graph_jobs.rebuild_graph(ns, g))
    assert first == _rows(graph_jobs.rebuild_graph(ns, g))
    assert gr.alert_paths(graph_jobs.read_graph(ns)).count() == gr.alert_paths(g).count()


def test_report_views_show_later_writes(spark, tiny):
    report_jobs.register_report_views(spark, tiny)
    jobs = {
        "vi_flagged_transactions_summary": report_jobs.flagged_transactions_summary,
        "vi_alerts_per_week": report_jobs.alerts_per_week,
        "vi_risk_score_buckets": report_jobs.risk_score_buckets,
        "vi_suspicious_activity_heatmap": report_jobs.suspicious_activity_heatmap,
    }
    assert jobs.keys() == report_jobs.REPORT_VIEWS.keys()
    for view, job in jobs.items():
        rows = spark.table(f"fraud.{view}")
        assert _rows(rows) == _rows(job(spark, tiny).select(*rows.columns))
    spark.sql(f"INSERT INTO fraud.transactions SELECT 'new', account_id, customer_id, device_id, amount, 'New shop', location, timestamp, true, reason, {MONTH} FROM fraud.transactions LIMIT 1")
    assert spark.table("fraud.transactions").where("transaction_id = 'new'").count() == 1
    assert spark.table("fraud.vi_suspicious_activity_heatmap").where("merchant = 'New shop'").count() == 1
    again = report_jobs.register_report_views(spark, tiny)
    assert {r.view_name for r in again.collect()} == set(report_jobs.REPORT_VIEWS)
    assert spark.table("fraud.vi_suspicious_activity_heatmap").where("merchant = 'New shop'").count() == 0


def test_marked_transactions_are_stored(spark, tiny):
    rows = det_jobs.mark_flagged(spark, tiny)
    assert _rows(rows) == _rows(spark.table("fraud.transactions").drop(MONTH))


def test_merged_customers_after_a_stop_at_every_write(ns, odd):
    tables = ("customers", "accounts", "customer_devices", "transactions")
    db = open_tables(ns.spark, odd).exact_distinct()
    pairs = {r.customer_id: r.kept_customer_id for r in customers.duplicate_customers(db.customers).collect()}
    expected = _rows(customers.merge_duplicate_customers(ns.spark, odd, f"{ns.name}_whole"))
    assert pairs and {r[0]: r[1] for r in expected} == pairs

    ns = _loaded(ns, odd, tables)
    for stop in range(5):
        ns.stop = stop
        with pytest.raises(Stopped):
            customers.merge_duplicates(ns)
    assert _rows(customers.merge_duplicates(ns)) == expected
    assert customers.merge_duplicates(ns).count() == 0

    assert _rows(ns.read("customers")) == _rows(db.customers.where(~F.col("customer_id").isin(list(pairs))))
    for name in tables[1:]:
        rows = getattr(db, name).collect()
        at = getattr(db, name).columns.index("customer_id")
        moved = Counter(tuple(pairs.get(v, v) if i == at else v for i, v in enumerate(r)) for r in rows)
        assert _rows(ns.read(name)) == (Counter(set(moved)) if name == "customer_devices" else moved)


def test_daily_run_after_a_stop_in_each_step(ns, tiny, monkeypatch):
    expected = {r.result: r.row_count for r in daily.daily_fraud_run(ns.spark, tiny, ns.name).collect()}
    assert len(expected) == 18
    db = open_tables(ns.spark, tiny)
    assert expected["transactions"] == distinct_rows(db.transactions, "transactions").count()
    assert expected["fraud_alerts"] == db.fraud_alerts.count() + det_jobs.run_detection(ns.spark, tiny).count()
    for step in ("upsert_signups", "run_detection_job", "rebuild_graph"):
        with monkeypatch.context() as patch:
            whole = getattr(daily, step)

            def stopped(*args, whole=whole):
                whole(*args)
                raise Stopped

            patch.setattr(daily, step, stopped)
            with pytest.raises(Stopped):
                daily.daily_fraud_run(ns.spark, tiny, ns.name)
    assert {r.result: r.row_count for r in daily.daily_fraud_run(ns.spark, tiny, ns.name).collect()} == expected
