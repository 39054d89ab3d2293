"""The three-chain demonstration graph: one customer, device, transaction and
alert per chain, one chain per severity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fraudlens.operators import graph as gr
from fraudlens.plans.graph import graph_of
from fraudlens.schema import SPECS
from fraudlens.sources.raw import FraudTables

DAY = dt.datetime(2025, 3, 4, 10, 0, 0)

# (customer, device, device type, transaction, amount, merchant, location, alert, severity)
CHAINS = [
    ("C001", "D001", "Mobile", "T001", "5000.00", "Amazon", "NY", "A001", "Moderate"),
    ("C002", "D002", "Laptop", "T002", "7000.00", "eBay", "CA", "A002", "High"),
    ("C003", "D003", "Tablet", "T003", "9000.00", "Walmart", "TX", "A003", "Critical"),
]


@pytest.fixture(scope="module")
def demo(spark) -> gr.FraudGraph:
    def frame(name, rows):
        return spark.createDataFrame(rows, SPECS[name].schema)

    # Names and e-mails are made up for the test.
    customers = frame(
        "customers", [(c, f"Name {c}", f"{c.lower()}@example.com", DAY.date(), 60) for c, *_ in CHAINS]
    )
    devices = frame("devices", [(d, kind, "10.0.0.1") for _, d, kind, *_ in CHAINS])
    links = frame("customer_devices", [(c, d) for c, d, *_ in CHAINS])
    accounts = frame("accounts", [])
    tx = frame(
        "transactions",
        [(t, None, c, d, Decimal(a), m, loc, DAY, True, None) for c, d, _, t, a, m, loc, _, _ in CHAINS],
    )
    alerts = frame("fraud_alerts", [(al, t, sev, "demo", DAY) for _, _, _, t, _, _, _, al, sev in CHAINS])
    return graph_of(FraudTables(customers, accounts, devices, links, tx, alerts))


def test_the_demo_graph_has_twelve_nodes_and_nine_edges(demo):
    nodes = sum(df.count() for df in (demo.customer, demo.device, demo.transaction, demo.alert))
    edges = sum(df.count() for df in (demo.uses, demo.used_in, demo.triggered))
    assert (nodes, edges) == (12, 9)


def test_three_paths_one_per_customer(demo):
    assert gr.alert_paths(demo).count() == 3
    top = {r.name: r.alerts for r in gr.most_flagged_customers(demo, 5).collect()}
    assert top == {"Name C001": 1, "Name C002": 1, "Name C003": 1}


def test_one_alert_per_severity(demo):
    assert [(r.severity, r["count"]) for r in gr.severity_counts(demo).collect()] == [
        ("Moderate", 1),
        ("High", 1),
        ("Critical", 1),
    ]


def test_one_day_with_three_alerts(demo):
    assert [(r.date, r["count"]) for r in gr.daily_alert_trend(demo).collect()] == [(DAY.date(), 3)]


def test_pivot_has_a_one_on_each_chain(demo):
    rows = {tuple(r) for r in gr.merchant_location_pivot(demo).collect()}
    assert rows == {("Amazon", "NY", 1), ("eBay", "CA", 1), ("Walmart", "TX", 1)}
