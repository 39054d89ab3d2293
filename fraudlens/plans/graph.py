"""Graph jobs: node and edge frames, path analytics, and the stored graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import detection as det
from fraudlens.operators import graph as gr
from fraudlens.operators.keys import without_keys
from fraudlens.plans.defaults import RUN_TS, TOP_K
from fraudlens.plans.sql_parts import DISTINCT_TABLES, GRAPH, PENDING_AND_NEW_ALERTS
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace
from fraudlens.sources.raw import FraudTables, open_tables
from fraudlens.sources.shared import stored

GRAPH_TABLES = {
    "Customer": "graph_customer",
    "Device": "graph_device",
    "Transaction": "graph_transaction",
    "Alert": "graph_alert",
    "USES": "graph_uses",
    "USED_IN": "graph_used_in",
    "TRIGGERED": "graph_triggered",
}


def graph_of(db: FraudTables) -> gr.FraudGraph:
    return gr.build_graph(db.customers, db.devices, db.customer_devices, db.transactions, db.fraud_alerts)


def graph_to_store(db: FraudTables) -> gr.FraudGraph:
    """The graph of tables that are cheap to read, for writing all its elements.

    What several elements need is worked out once: the devices that transactions
    name but that don't exist, usually few, and the alerts whose transaction is a node.
    """
    devices = db.devices.select("device_id")
    used = db.transactions.where(F.col("device_id").isNotNull())
    unknown = stored(used.select("device_id").distinct().join(devices, "device_id", "left_anti"), "unknown-devices")
    known = without_keys(used, unknown, "device_id")
    raised = db.fraud_alerts.join(known.select("transaction_id"), "transaction_id", "left_semi")
    return gr.graph_of_known(db.customers, db.devices, db.customer_devices, known, stored(raised, "graph-alerts", compression="zstd"))


def rebuild_graph(ns: Namespace, g: gr.FraudGraph) -> DataFrame:
    """Replace the stored graph, one catalog table for each kind of node and edge.

    Rebuilding twice gives the same graph, never a doubled one. Returns
    ``(element, row_count)``.
    """
    counts = []
    for label, df in g.elements():
        table = GRAPH_TABLES[label]
        ns.replace(table, df)
        counts.append(ns.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("element"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def read_graph(ns: Namespace) -> gr.FraudGraph:
    """The stored graph."""
    return gr.FraudGraph(*[ns.read(table) for table in GRAPH_TABLES.values()])


def _graph(spark: SparkSession, folder: str) -> gr.FraudGraph:
    return graph_of(open_tables(spark, folder).distinct())


# -- folder-level jobs --------------------------------------------------------


def customer_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).customer


def device_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).device


def uses_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).uses


def transaction_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).transaction


def used_in_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).used_in


def alert_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).alert


def triggered_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).triggered


def alert_paths(spark: SparkSession, folder: str) -> DataFrame:
    return gr.alert_paths(_graph(spark, folder))


def alert_facts(spark: SparkSession, folder: str) -> DataFrame:
    return gr.alert_facts(_graph(spark, folder))


def most_flagged_customers(spark: SparkSession, folder: str) -> DataFrame:
    return gr.most_flagged_customers(_graph(spark, folder), TOP_K)


def alert_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return gr.alert_distribution(_graph(spark, folder))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gr.severity_counts(_graph(spark, folder))


def daily_alert_trend(spark: SparkSession, folder: str) -> DataFrame:
    return gr.daily_alert_trend(_graph(spark, folder))


def merchant_location_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return gr.merchant_location_pivot(_graph(spark, folder))


def shared_device_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices shared by two or more customers, with their alert and path counts."""
    return gr.shared_device_alerts(_graph(spark, folder))


def most_flagged_after_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Top names by paths in the graph rebuilt after a detection run.

    Path counts read no flag, so the run's only effect that matters here is
    its new alerts; the transactions are used as they are.
    """
    db = open_tables(spark, folder).distinct()
    new_alerts = det.generate_alerts(det.pending_transactions(db.transactions, db.fraud_alerts), RUN_TS)
    db = db.with_tables(fraud_alerts=db.fraud_alerts.unionByName(new_alerts.select(*db.fraud_alerts.columns)))
    return gr.most_flagged_customers(graph_of(db), TOP_K)


def rebuild_fraud_graph(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Replace the seven graph tables of the catalog; count what was written."""
    db = open_tables(spark, folder).distinct()
    used = db.transactions.select("transaction_id", "device_id", "amount", "merchant", "location", "timestamp")
    db = db.with_tables(transactions=stored(used, "graph-transactions", compression="zstd"))
    return rebuild_graph(Namespace(spark, namespace), graph_to_store(db))


# -- the same results stated as DuckDB SQL over the raw tables ---------------

_G = f"WITH {DISTINCT_TABLES}, {GRAPH.format(tx='tx', alerts='alerts')}"

CUSTOMER_NODES_SQL = "SELECT customer_id, name, email FROM (SELECT DISTINCT * FROM customers)"

DEVICE_NODES_SQL = "SELECT device_id, device_type, ip_address FROM (SELECT DISTINCT * FROM devices)"

USES_EDGES_SQL = f"{_G} SELECT customer_id AS src, device_id AS dst FROM uses"

TRANSACTION_NODES_SQL = f'{_G} SELECT transaction_id, amount, merchant, location, "timestamp" FROM tnodes'

USED_IN_EDGES_SQL = f"{_G} SELECT device_id AS src, transaction_id AS dst FROM tnodes"

ALERT_NODES_SQL = f"{_G} SELECT alert_id, severity, description, created_at FROM anodes"

TRIGGERED_EDGES_SQL = f"{_G} SELECT transaction_id AS src, alert_id AS dst FROM anodes"

ALERT_PATHS_SQL = f"{_G} SELECT * FROM paths"

ALERT_FACTS_SQL = f"{_G} SELECT severity, created_at, amount, merchant, location FROM paths"

_TOP_NAMES = """
SELECT customer_name AS name, count(*) AS alerts FROM paths
GROUP BY customer_name
ORDER BY alerts DESC, name ASC NULLS LAST
LIMIT 5"""

MOST_FLAGGED_CUSTOMERS_SQL = f"{_G} {_TOP_NAMES}"

MOST_FLAGGED_AFTER_DETECTION_SQL = f"""
WITH {DISTINCT_TABLES}, {PENDING_AND_NEW_ALERTS},
all_alerts AS (SELECT * FROM alerts UNION ALL SELECT * FROM new_alerts),
{GRAPH.format(tx='tx', alerts='all_alerts')}
{_TOP_NAMES}"""

# Grouping the expanded paths by device: users are the distinct customers,
# and every user pairs with every alert, so alerts = paths / users.
SHARED_DEVICE_ALERTS_SQL = f"""{_G}
SELECT device_id, device_type, count(DISTINCT customer_id) AS users,
       CAST(count(*) / count(DISTINCT customer_id) AS BIGINT) AS alerts, count(*) AS paths
FROM paths GROUP BY device_id, device_type HAVING count(DISTINCT customer_id) >= 2"""

ALERT_DISTRIBUTION_SQL = f"{_G} SELECT severity, count(*) AS count FROM anodes GROUP BY severity"

SEVERITY_COUNTS_SQL = f"""{_G}
SELECT s.severity, coalesce(p.n, 0) AS count
FROM (VALUES ('Moderate', 0), ('High', 1), ('Critical', 2)) s(severity, rk)
LEFT JOIN (SELECT severity, count(*) AS n FROM paths GROUP BY severity) p ON p.severity = s.severity
ORDER BY s.rk"""

DAILY_ALERT_TREND_SQL = f"""{_G}
SELECT CAST(created_at AS DATE) AS date, count(*) AS count
FROM paths WHERE created_at IS NOT NULL
GROUP BY 1 ORDER BY 1"""

REBUILD_FRAUD_GRAPH_SQL = f"""{_G}
SELECT 'Customer' AS element, (SELECT count(*) FROM cust) AS row_count
UNION ALL SELECT 'Device', (SELECT count(*) FROM dev)
UNION ALL SELECT 'Transaction', (SELECT count(*) FROM tnodes)
UNION ALL SELECT 'Alert', (SELECT count(*) FROM anodes)
UNION ALL SELECT 'USES', (SELECT count(*) FROM uses)
UNION ALL SELECT 'USED_IN', (SELECT count(*) FROM tnodes)
UNION ALL SELECT 'TRIGGERED', (SELECT count(*) FROM anodes)"""
