"""Physical plans: no Python UDF, no cartesian product, filters reach the scan."""

from __future__ import annotations

import pytest

from conftest import data_dir
from fraudlens.plans import detection, graph, quality, reports, synthetic

JOBS = [
    detection.pending_transactions,
    detection.mark_flagged,
    reports.flagged_transactions_summary,
    reports.alert_details,
    reports.heatmap_after_detection,
    graph.alert_paths,
    graph.most_flagged_customers,
    graph.severity_counts,
    quality.validate_fraud_tables,
    synthetic.generate_transactions,
    synthetic.assign_identities,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm_and_has_no_product(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_amount_filter_is_pushed_to_parquet(spark, tiny):
    plan = _plan(detection.pending_transactions(spark, tiny))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,4000.00)" in plan


def test_summary_scans_only_needed_columns(spark, tiny):
    df = reports.suspicious_activity_heatmap(spark, tiny)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "risk_score" not in plan


# Jobs whose every shuffle must stay spread over many tasks: no exchange to a
# single partition, and so no window without a partition key.
SPREAD_JOBS = [
    detection.flag_on_ingest,
    detection.mark_flagged,
    detection.pending_transactions,
    reports.flagged_transactions_summary,
    reports.alerts_per_week,
    reports.risk_score_buckets,
    reports.suspicious_activity_heatmap,
    reports.alert_details,
    reports.alert_customer_exposure,
    graph.alert_paths,
    graph.most_flagged_customers,
    graph.shared_device_alerts,
    graph.daily_alert_trend,
    quality.validate_fraud_tables,
    quality.check_unique,
]


@pytest.mark.parametrize("job", SPREAD_JOBS, ids=lambda j: j.__name__)
def test_no_shuffle_to_a_single_partition(spark, tiny, job):
    assert "SinglePartition" not in _plan(job(spark, tiny))


@pytest.mark.parametrize(
    "job", [graph.alert_paths, graph.alert_facts, graph.severity_counts, graph.daily_alert_trend, graph.most_flagged_customers], ids=lambda j: j.__name__
)
def test_graph_jobs_need_few_joins(spark, tiny, job):
    joins = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins <= 5


@pytest.fixture
def easily_skewed(spark):
    """Limits so low that the large customer and the shared terminals of a small table count as skewed."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job, key",
    [
        (reports.alert_details, "customer_id"),
        (reports.flagged_transactions_summary, "customer_id"),
        (graph.alert_paths, "device_id"),
        (graph.alert_facts, "device_id"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_hot_keys_are_split(spark, easily_skewed, job, key):
    folder = data_dir("sf0.01")
    df = job(spark, folder)
    df.collect()
    final = _plan(df).split("+- == Initial Plan ==")[0]
    assert any("skew=true" in line and f"Join(skew=true) [{key}#" in line for line in final.splitlines())
