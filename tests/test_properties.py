"""Whole-table properties: report sums, and results independent of partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import detection, graph, quality, reports, synthetic
from fraudlens.sources.raw import open_tables


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_weekly_counts_sum_to_the_alert_count(spark, folder):
    alerts = open_tables(spark, folder).fraud_alerts.count()
    weekly = reports.alerts_per_week(spark, folder)
    assert weekly.agg(F.sum("total_alerts")).first()[0] == alerts
    # A NULL creation time is its own group; every other group has a real week.
    assert weekly.where(F.col("year").isNotNull() & ~F.col("week").between(1, 54)).count() == 0


def test_risk_buckets_sum_to_the_customers(spark, folder):
    customers = open_tables(spark, folder).distinct().customers.count()
    total = reports.risk_score_buckets(spark, folder).agg(F.sum("customer_count")).first()[0]
    assert total == customers


@pytest.mark.parametrize(
    "job",
    [
        detection.pending_transactions,
        reports.suspicious_activity_heatmap,
        reports.alert_customer_exposure,
        graph.most_flagged_customers,
        graph.shared_device_alerts,
        quality.validate_fraud_tables,
        synthetic.generate_transactions,
        synthetic.assign_identities,
    ],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
