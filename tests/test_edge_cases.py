"""A hand-built dataset whose results were worked out row by row.

It covers what the sample data rarely shows together: amounts exactly on
the thresholds, a large transaction that arrived unflagged, a transaction
alerted twice, a flagged transaction with no alert, a shared device, NULL
merchant, account and device, and a NULL risk score.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import graph as gr
from fraudlens.operators import reports as rep
from fraudlens.plans.graph import graph_of
from fraudlens.schema import SPECS
from fraudlens.sources.raw import FraudTables

RUN_TS = dt.datetime(2024, 1, 7, 12, 0, 0)  # a Sunday
T0 = dt.datetime(2024, 1, 5, 9, 30, 0)


def _tx(tid, acct, cust, dev, amount, merchant, location, flagged):
    return (tid, acct, cust, dev, Decimal(amount), merchant, location, T0, flagged, None)


@pytest.fixture(scope="module")
def db(spark) -> FraudTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, SPECS[name].schema)

    customers = frame(
        "customers",
        [
            ("c1", "Ana", "ana@example.com", dt.date(2020, 1, 1), 49),
            ("c2", "Bo", "bo@example.com", dt.date(2020, 1, 1), 50),
            ("c3", "Bo", "bo2@example.com", dt.date(2020, 1, 1), 75),
            ("c4", "Cy", "cy@example.com", dt.date(2020, 1, 1), 76),
            ("c5", "Di", "di@example.com", dt.date(2020, 1, 1), None),
        ],
    )
    accounts = frame(
        "accounts",
        [
            ("a1", "c1", "Savings", Decimal("10.00")),
            ("a2", "c2", "Checking", Decimal("10.00")),
            ("a3", "c3", "Savings", Decimal("10.00")),
        ],
    )
    devices = frame(
        "devices", [("d1", "Mobile", "10.0.0.1"), ("d2", "Laptop", "10.0.0.2"), ("d3", "Tablet", "10.0.0.3")]
    )
    links = frame("customer_devices", [("c1", "d1"), ("c2", "d2"), ("c3", "d3"), ("c4", "d1")])
    tx = frame(
        "transactions",
        [
            _tx("t1", "a1", "c1", "d1", "4000.00", "Amazon", "NY", False),
            _tx("t2", "a1", "c1", "d1", "4000.01", "Amazon", "NY", False),
            _tx("t3", "a2", "c2", "d2", "6000.00", "eBay", "CA", True),
            _tx("t4", "a2", "c2", "d2", "6000.01", "eBay", "NY", True),
            _tx("t5", "a3", "c3", "d3", "8000.00", None, "TX", True),
            _tx("t6", None, "c1", None, "8000.01", "Target", "FL", True),
            _tx("t7", "a1", "c1", "d1", "9000.00", "Amazon", "NY", True),
            _tx("t8", "a3", "c3", "d3", "10.00", "Target", "FL", True),
        ],
    )
    alerts = frame(
        "fraud_alerts",
        [
            ("x1", "t7", "Critical", "old", dt.datetime(2000, 12, 31, 12, 0)),
            ("x2", "t7", "High", "old", dt.datetime(2001, 1, 1, 12, 0)),
        ],
    )
    return FraudTables(customers, accounts, devices, links, tx, alerts)


@pytest.fixture(scope="module")
def after(db):
    tx_after, new_alerts = det.detect(db.transactions, db.fraud_alerts, RUN_TS, "intended")
    return db.with_tables(transactions=tx_after, fraud_alerts=db.fraud_alerts.unionByName(new_alerts)), new_alerts


def test_new_alerts_follow_strict_tiers(db, after):
    _, new_alerts = after
    got = {r.transaction_id: r.severity for r in new_alerts.collect()}
    assert got == {"t2": "Moderate", "t3": "Moderate", "t4": "High", "t5": "High", "t6": "Critical"}


def test_description_prints_two_decimals(after):
    _, new_alerts = after
    got = {r.transaction_id: r.description for r in new_alerts.collect()}
    assert got["t2"] == "Transaction of $4000.01 flagged for review"
    assert got["t5"] == "Transaction of $8000.00 flagged for review"


def test_second_run_adds_nothing(after):
    db2, _ = after
    _, again = det.detect(db2.transactions, db2.fraud_alerts, RUN_TS, "intended")
    assert again.count() == 0


def test_detection_flags_pending_rows_only(db, after):
    db2, _ = after
    rows = {r.transaction_id: (r.is_flagged, r.reason) for r in db2.transactions.collect()}
    reason = "Flagged due to high transaction amount"
    assert rows["t1"] == (False, None)
    for t in ["t2", "t3", "t4", "t5", "t6"]:
        assert rows[t] == (True, reason)
    assert rows["t7"] == (True, None)
    assert rows["t8"] == (True, None)


def test_as_written_mode_leaves_transactions(db):
    tx_after, new_alerts = det.detect(db.transactions, db.fraud_alerts, RUN_TS, "as_written")
    assert sorted(tx_after.collect()) == sorted(db.transactions.collect())
    assert new_alerts.count() == 5


def test_summary_fans_out_alerts(after, db):
    db2, _ = after
    rows = rep.flagged_transactions_summary(db2.transactions, db2.accounts, db2.customers, db2.fraud_alerts)
    got = sorted((r.transaction_id, r.severity or "") for r in rows.collect())
    assert got == [
        ("t2", "Moderate"),
        ("t3", "Moderate"),
        ("t4", "High"),
        ("t5", "High"),
        ("t7", "Critical"),
        ("t7", "High"),
        ("t8", ""),
    ]
    tx_w, new_w = det.detect(db.transactions, db.fraud_alerts, RUN_TS, "as_written")
    as_written = rep.flagged_transactions_summary(
        tx_w, db.accounts, db.customers, db.fraud_alerts.unionByName(new_w)
    )
    assert as_written.count() == 6


def test_weeks_are_sunday_based(after):
    db2, _ = after
    got = {(r.year, r.week): r.total_alerts for r in rep.alerts_per_week(db2.fraud_alerts).collect()}
    assert got == {(2000, 54): 1, (2001, 1): 1, (2024, 2): 5}


def test_risk_buckets_put_null_in_high(db):
    got = {r.risk_level: r.customer_count for r in rep.risk_score_buckets(db.customers).collect()}
    assert got == {"Low Risk": 1, "Medium Risk": 2, "High Risk": 2}


def test_heatmap_after_detection(after, db):
    db2, _ = after
    expected = {
        ("Amazon", "NY"): 2,
        ("eBay", "CA"): 1,
        ("eBay", "NY"): 1,
        (None, "TX"): 1,
        ("Target", "FL"): 2,
    }
    got = {(r.merchant, r.location): r.flagged_count for r in rep.suspicious_activity_heatmap(db2.transactions).collect()}
    assert got == expected
    direct = rep.heatmap_after_detection(db.transactions, db.fraud_alerts).collect()
    assert {(r.merchant, r.location): r.flagged_count for r in direct} == expected


def test_alert_listing_is_newest_first(after):
    db2, _ = after
    rows = rep.alert_details(db2.fraud_alerts, db2.transactions, db2.customers).collect()
    assert len(rows) == 7
    assert [r.alert_id for r in rows[-2:]] == ["x2", "x1"]
    stamps = [r.created_at for r in rows]
    assert stamps == sorted(stamps, reverse=True)


@pytest.fixture(scope="module")
def g(after):
    db2, _ = after
    return graph_of(db2)


def test_paths_pair_every_device_user_with_every_alert(g):
    assert gr.alert_paths(g).count() == 9
    assert gr.alert_facts(g).count() == 9


def test_most_flagged_names(g):
    got = [(r.name, r.alerts) for r in gr.most_flagged_customers(g, 5).collect()]
    assert got == [("Ana", 3), ("Bo", 3), ("Cy", 3)]


def test_alert_distribution_counts_edges(g):
    got = {r.severity: r["count"] for r in gr.alert_distribution(g).collect()}
    assert got == {"Moderate": 2, "High": 3, "Critical": 1}


def test_severity_counts_count_paths_in_fixed_order(g):
    got = [(r.severity, r["count"]) for r in gr.severity_counts(g).collect()]
    assert got == [("Moderate", 3), ("High", 4), ("Critical", 2)]


def test_daily_trend(g):
    got = [(r.date, r["count"]) for r in gr.daily_alert_trend(g).collect()]
    assert got == [(dt.date(2000, 12, 31), 2), (dt.date(2001, 1, 1), 2), (dt.date(2024, 1, 7), 5)]


def test_merchant_location_pivot(g):
    rows = {tuple(r) for r in gr.merchant_location_pivot(g).collect()}
    assert rows == {("Amazon", "NY", 6), ("eBay", "CA", 1), ("eBay", "NY", 1)}


def test_alert_customer_exposure(spark, after):
    db2, _ = after
    # Two made-up extra alerted transactions: one without a customer, one
    # whose customer is not in the customers table.
    extra_tx = spark.createDataFrame(
        [
            _tx("t9", None, None, "d2", "5000.00", "eBay", "CA", True),
            _tx("t10", None, "c9", "d3", "7000.00", "eBay", "CA", True),
        ],
        SPECS["transactions"].schema,
    )
    extra_alerts = spark.createDataFrame(
        [("x9", "t9", "Moderate", "m", RUN_TS), ("x10", "t10", "High", "h", RUN_TS), ("x11", None, "High", "h", RUN_TS)],
        SPECS["fraud_alerts"].schema,
    )
    got = {
        r.customer_id: (r.name, r.alerted_transactions, r.alerts, str(r.alerted_amount), str(r.largest_amount), r.devices)
        for r in rep.alert_customer_exposure(
            db2.transactions.unionByName(extra_tx),
            db2.fraud_alerts.unionByName(extra_alerts),
            db2.customers,
        ).collect()
    }
    assert got == {
        # t7 has two alerts but counts once; t6 has no device.
        "c1": ("Ana", 3, 4, "21000.02", "9000.00", 1),
        "c2": ("Bo", 2, 2, "12000.01", "6000.01", 1),
        "c3": ("Bo", 1, 1, "8000.00", "8000.00", 1),
        "c9": (None, 1, 1, "7000.00", "7000.00", 1),
    }


def test_shared_device_alerts_match_the_expanded_paths(g):
    """Counts from per-device aggregates equal counts over the flattened paths."""
    brute = {
        r.device_id: (r.users, r.paths)
        for r in gr.alert_paths(g)
        .groupBy("device_id")
        .agg(F.countDistinct("customer_id").alias("users"), F.count(F.lit(1)).alias("paths"))
        .where(F.col("users") >= 2)
        .collect()
    }
    rows = gr.shared_device_alerts(g).collect()
    assert {r.device_id: (r.users, r.paths) for r in rows} == brute
    assert brute
    assert all(r.users * r.alerts == r.paths for r in rows)


def test_severity_counts_on_empty_graph(spark, db):
    empty = db.with_tables(fraud_alerts=db.fraud_alerts.limit(0))
    got = [(r.severity, r["count"]) for r in gr.severity_counts(graph_of(empty)).collect()]
    assert got == [("Moderate", 0), ("High", 0), ("Critical", 0)]
