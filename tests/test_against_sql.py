"""Every job with a statable result against the DuckDB SQL that states it, on two table sets.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.001`` is clean
apart from the dirt the landing feed always carries.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from fraudlens.plans import behaviour, customers, detection, follow_up, graph, loading, quality, reports, synthetic
from fraudlens.streaming import jobs as streams


def _without_ids(job):
    return lambda spark, folder: job(spark, folder).drop("alert_id")


# (job, SQL of its result, whether row order is part of the result)
CASES = {
    "flag_on_ingest": (detection.flag_on_ingest, detection.FLAG_ON_INGEST_SQL, False),
    "mark_flagged": (detection.mark_flagged, detection.MARK_FLAGGED_SQL, False),
    "pending_transactions": (detection.pending_transactions, detection.PENDING_TRANSACTIONS_SQL, False),
    "run_detection": (detection.run_detection, detection.NEW_ALERTS_SQL, False),
    "run_detection_as_written": (detection.run_detection_as_written, detection.NEW_ALERTS_SQL, False),
    "detect_and_list_alerts": (detection.detect_and_list_alerts, detection.DETECT_AND_LIST_ALERTS_SQL, True),
    "severity_smoke_test": (detection.severity_smoke_test, detection.SEVERITY_SMOKE_TEST_SQL, True),
    "flagged_transactions_summary": (
        reports.flagged_transactions_summary,
        reports.FLAGGED_TRANSACTIONS_SUMMARY_SQL,
        False,
    ),
    "alerts_per_week": (reports.alerts_per_week, reports.ALERTS_PER_WEEK_SQL, False),
    "alerts_per_week_monday": (reports.alerts_per_week_monday, reports.ALERTS_PER_WEEK_MONDAY_SQL, False),
    "risk_score_buckets": (reports.risk_score_buckets, reports.RISK_SCORE_BUCKETS_SQL, False),
    "suspicious_activity_heatmap": (
        reports.suspicious_activity_heatmap,
        reports.SUSPICIOUS_ACTIVITY_HEATMAP_SQL,
        False,
    ),
    "alert_details": (reports.alert_details, reports.ALERT_DETAILS_SQL, True),
    "heatmap_after_detection": (reports.heatmap_after_detection, reports.HEATMAP_AFTER_DETECTION_SQL, False),
    "flagged_summary_after_detection": (
        reports.flagged_summary_after_detection,
        reports.FLAGGED_SUMMARY_AFTER_DETECTION_SQL,
        False,
    ),
    "weekly_alerts_after_detection": (
        reports.weekly_alerts_after_detection,
        reports.WEEKLY_ALERTS_AFTER_DETECTION_SQL,
        False,
    ),
    "register_report_views": (reports.register_report_views, reports.REGISTER_REPORT_VIEWS_SQL, False),
    "alert_customer_exposure": (reports.alert_customer_exposure, reports.ALERT_CUSTOMER_EXPOSURE_SQL, False),
    "customer_nodes": (graph.customer_nodes, graph.CUSTOMER_NODES_SQL, False),
    "device_nodes": (graph.device_nodes, graph.DEVICE_NODES_SQL, False),
    "uses_edges": (graph.uses_edges, graph.USES_EDGES_SQL, False),
    "transaction_nodes": (graph.transaction_nodes, graph.TRANSACTION_NODES_SQL, False),
    "used_in_edges": (graph.used_in_edges, graph.USED_IN_EDGES_SQL, False),
    "alert_nodes": (graph.alert_nodes, graph.ALERT_NODES_SQL, False),
    "triggered_edges": (graph.triggered_edges, graph.TRIGGERED_EDGES_SQL, False),
    "alert_paths": (graph.alert_paths, graph.ALERT_PATHS_SQL, False),
    "alert_facts": (graph.alert_facts, graph.ALERT_FACTS_SQL, False),
    "most_flagged_customers": (graph.most_flagged_customers, graph.MOST_FLAGGED_CUSTOMERS_SQL, True),
    "alert_distribution": (graph.alert_distribution, graph.ALERT_DISTRIBUTION_SQL, False),
    "severity_counts": (graph.severity_counts, graph.SEVERITY_COUNTS_SQL, True),
    "daily_alert_trend": (graph.daily_alert_trend, graph.DAILY_ALERT_TREND_SQL, True),
    "shared_device_alerts": (graph.shared_device_alerts, graph.SHARED_DEVICE_ALERTS_SQL, False),
    "most_flagged_after_detection": (
        graph.most_flagged_after_detection,
        graph.MOST_FLAGGED_AFTER_DETECTION_SQL,
        True,
    ),
    "rebuild_fraud_graph": (graph.rebuild_fraud_graph, graph.REBUILD_FRAUD_GRAPH_SQL, False),
    "apply_defaults": (loading.apply_defaults_to_signups, loading.APPLY_DEFAULTS_SQL, False),
    "load_fraud_tables": (loading.load_fraud_tables, loading.LOAD_FRAUD_TABLES_SQL, False),
    "ingest_transactions": (loading.ingest_transactions, loading.INGEST_TRANSACTIONS_SQL, False),
    "upsert_customer_signups": (loading.upsert_customer_signups, loading.UPSERT_CUSTOMER_SIGNUPS_SQL, False),
    "strict_load_with_quarantine": (
        loading.strict_load_with_quarantine,
        quality.STRICT_LOAD_WITH_QUARANTINE_SQL,
        False,
    ),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL, False),
    "check_foreign_keys": (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL, False),
    "check_device_ownership": (quality.check_device_ownership, quality.CHECK_DEVICE_OWNERSHIP_SQL, False),
    "check_domains": (quality.check_domains, quality.CHECK_DOMAINS_SQL, False),
    "validate_fraud_tables": (quality.validate_fraud_tables, quality.VALIDATE_FRAUD_TABLES_SQL, False),
    "pseudonymize_customers": (synthetic.pseudonymize_customers, synthetic.PSEUDONYMIZE_CUSTOMERS_SQL, False),
    "provision_accounts": (synthetic.provision_accounts, synthetic.PROVISION_ACCOUNTS_SQL, False),
    "assign_devices": (synthetic.assign_devices, synthetic.ASSIGN_DEVICES_SQL, False),
    "draw_accounts": (synthetic.draw_accounts, synthetic.DRAW_ACCOUNTS_SQL, False),
    "draw_device_per_customer": (
        synthetic.draw_device_per_customer,
        synthetic.DRAW_DEVICE_PER_CUSTOMER_SQL,
        False,
    ),
    "generate_transactions": (synthetic.generate_transactions, synthetic.GENERATE_TRANSACTIONS_SQL, False),
    "assign_identities": (synthetic.assign_identities, synthetic.ASSIGN_IDENTITIES_SQL, False),
    "inject_probe_transactions": (
        synthetic.inject_probe_transactions,
        synthetic.INJECT_PROBE_TRANSACTIONS_SQL,
        False,
    ),
    "transaction_velocity": (behaviour.transaction_velocity, behaviour.TRANSACTION_VELOCITY_SQL, False),
    "arrival_lateness": (behaviour.arrival_lateness, behaviour.ARRIVAL_LATENESS_SQL, False),
    "investigation_cases": (follow_up.investigation_cases, follow_up.INVESTIGATION_CASES_SQL, False),
    "audit_detection_runs": (follow_up.audit_detection_runs, follow_up.AUDIT_DETECTION_RUNS_SQL, False),
    "raise_location_alerts": (_without_ids(detection.raise_location_alerts), detection.LOCATION_ALERTS_SQL, False),
    "fraud_rings": (customers.fraud_rings, customers.FRAUD_RINGS_SQL, False),
    "merge_duplicate_customers": (customers.merge_duplicate_customers, customers.MERGE_DUPLICATE_CUSTOMERS_SQL, False),
    "suspicious_heatmap_stream": (streams.suspicious_heatmap_stream, streams.SUSPICIOUS_HEATMAP_STREAM_SQL, False),
    "alerts_per_week_stream": (streams.alerts_per_week_stream, streams.ALERTS_PER_WEEK_STREAM_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, tiny, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, tiny), tiny, sql, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql, ordered)
