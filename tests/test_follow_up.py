"""Cases and audited runs on small rows, at the limits of their rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlens.operators import follow_up
from fraudlens.schema import FRAUD_ALERTS, TRANSACTION_ARRIVALS

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1, 23, 59, 59, 999_999)


def _tx(spark, rows):
    return spark.createDataFrame([(i, c, Decimal(a)) for i, c, a in rows], "transaction_id string, customer_id string, amount decimal(12,2)")


def test_a_case_lasts_while_alerts_are_a_week_apart(spark):
    tx = _tx(spark, [("t1", "c", "10.00"), ("t2", "c", "5.50"), ("t3", None, "1.00")])
    times = [START, START + 7 * DAY, START + 7 * DAY, START + 14 * DAY, START + 21 * DAY + dt.timedelta(microseconds=1)]
    rows = [(f"a{i}", "t1" if i % 2 else "t2", s, None, t) for i, (t, s) in enumerate(zip(times, ["high ", "x", None, "MODERATE", None]))]
    rows += [("b1", "t3", "High", None, START), ("b2", "t1", "High", None, None), ("b3", "gone", "High", None, START)]
    assigned = follow_up.alerts_in_cases(follow_up.customer_alerts(tx, spark.createDataFrame(rows, FRAUD_ALERTS.schema)))
    assert {r.alert_id: r.opened_at for r in assigned.collect()} == {**{f"a{i}": START for i in range(4)}, "a4": times[4]}
    assert sorted(map(tuple, follow_up.investigation_cases(assigned).collect())) == [
        ("c", START, times[3], 4, 2, Decimal("15.50"), "High"),
        ("c", times[4], times[4], 1, 1, Decimal("5.50"), None),
    ]


def test_a_transaction_is_due_at_the_first_run_after_it_arrived(spark):
    last = dt.datetime(2025, 3, 5, 2)
    arrived = {"t0": last - DAY, "t1": last - DAY - dt.timedelta(microseconds=1), "t2": last, "t3": None, "t4": last - DAY, "t5": last - DAY}
    tx = _tx(spark, [(t, "c", "4000.00" if t == "t5" else "4000.01") for t in arrived])
    arrivals = spark.createDataFrame([(i, t, at) for i, (t, at) in enumerate([*arrived.items(), ("t0", last), ("t0", None)])], TRANSACTION_ARRIVALS.schema)
    alerts = spark.createDataFrame([("a1", "t0", None, None, last + DAY), ("a2", "t1", None, None, None)], FRAUD_ALERTS.schema)
    due = follow_up.due_transactions(tx, arrivals, alerts, last)
    assert sorted(map(tuple, due.collect())) == [("t0", last, True, True), ("t1", last - DAY, True, False), ("t4", last, False, False)]
    assert sorted(map(tuple, follow_up.audited_runs(due).collect())) == [(last - DAY, 1, 1, 0, 0), (last, 2, 1, 1, 1)]
