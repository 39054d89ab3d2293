"""Suspicion scores against the exact solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlens.operators.rings import suspicion_scores


def test_scores_far_from_any_alert_equal_the_exact_solution(spark):
    """A chain of customers with an alert at one end, a pair with many alerts, and loners."""
    uses = [(f"c{i}", f"d{i + j}") for i in range(6) for j in (0, 1)] + [("x", "p"), ("y", "p"), ("y", "q"), ("lone", "z")]
    alerted = ["c0"] + ["x"] * 40 + ["lone", "bare"]
    customers = sorted({c for c, _ in uses} | {"bare", "quiet"})
    nodes = customers + sorted({d for _, d in uses})
    edges = np.zeros((len(nodes), len(nodes)))
    for c, d in uses:
        edges[nodes.index(c), nodes.index(d)] = edges[nodes.index(d), nodes.index(c)] = 1
    own = np.array([alerted.count(n) for n in nodes], float)
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.5 * edges / np.maximum(1, edges.sum(axis=0)), 0.5 * own)

    tx = spark.createDataFrame([(str(i), c) for i, c in enumerate(alerted)], "transaction_id string, customer_id string")
    got = suspicion_scores(
        spark.createDataFrame([(c,) for c in customers], "customer_id string"),
        spark.createDataFrame(uses, "customer_id string, device_id string"), tx, tx.select("transaction_id").union(tx.select("transaction_id")),
    ).collect()
    assert {r.customer_id: r.alerts for r in got} == {c: alerted.count(c) for c in customers}
    assert {r.customer_id: r.score for r in got} == pytest.approx(dict(zip(customers, exact.tolist())), rel=1e-3, abs=0)
