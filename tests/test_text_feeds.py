"""Rows that arrive as text: what fits a type, and what is set aside."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlens.plans.loading import load_text


def test_values_that_would_change_are_set_aside(ns):
    columns = "account_id string, customer_id string, account_type string, balance string"
    rows = [
        ("a1", "c1", " Savings\n\"x\" ", "12.50"),
        ("a1", "c1", " Savings\n\"x\" ", "12.50"),
        ("a2", "", None, None),
        ("a3", "c1", "x", "12,50"),
        ("a4", "c1", "x", "12.505"),
        ("a5", "c1", "x", "10000000000"),
        ("a6", "c1", "x", ""),
    ]
    found = load_text(ns, {"accounts": ns.spark.createDataFrame(rows, columns)}).collect()
    assert sorted(map(tuple, found)) == [("accounts", "type:balance", r[0], r[3]) for r in rows[3:]]
    assert sorted(map(tuple, ns.read("accounts").collect())) == [("a1", "c1", " Savings\n\"x\" ", Decimal("12.50")), ("a2", "", None, None)]
    assert sorted(map(tuple, ns.read("accounts_set_aside").collect())) == rows[3:]


def test_times_keep_microseconds_and_need_no_zone(ns):
    columns = "alert_id string, transaction_id string, severity string, description string, created_at string"
    times = ["2025-01-02 03:04:05.000006", "2025-01-02T03:04", "2025-01-02 03:04:05+02:00", "2025-02-30 00:00:00", "2025-01-02 03:04:05.0000001"]
    rows = [(str(i), None, None, None, t) for i, t in enumerate(times)]
    found = load_text(ns, {"fraud_alerts": ns.spark.createDataFrame(rows, columns)}).collect()
    assert sorted(r.value for r in found) == sorted(times[2:])
    loaded = {r.alert_id: r.created_at for r in ns.read("fraud_alerts").collect()}
    assert loaded == {"0": dt.datetime(2025, 1, 2, 3, 4, 5, 6), "1": dt.datetime(2025, 1, 2, 3, 4)}


def test_one_row_may_have_several_wrong_values(ns):
    columns = "customer_id string, name string, email string, join_date string, risk_score string"
    rows = [("c1", "n", "e", "2025-01-02 10:00", "7.5"), ("c2", "n", "e", "2025-01-02", "7")]
    found = load_text(ns, {"customers": ns.spark.createDataFrame(rows, columns)}).collect()
    assert sorted(r.rule for r in found) == ["type:join_date", "type:risk_score"]
    assert ns.read("customers").collect() == [("c2", "n", "e", dt.date(2025, 1, 2), 7)]
