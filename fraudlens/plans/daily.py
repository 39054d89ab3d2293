"""The whole daily run over the catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.quality import violation_report
from fraudlens.plans.defaults import RUN_TS
from fraudlens.plans.detection import run_detection_job
from fraudlens.plans.graph import GRAPH_TABLES, graph_to_store, rebuild_graph
from fraudlens.plans.loading import catalog_tables, read_signups, upsert_signups, write_tables
from fraudlens.plans.reports import REPORT_VIEWS, register_views
from fraudlens.schema import CORE_TABLES
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, Namespace
from fraudlens.sources.raw import open_tables

VIOLATIONS_TABLE = "violations"


def daily_fraud_run(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load, add sign-ups, check the rules, raise alerts, refresh the views, rebuild the graph.

    Each step works on the catalog tables as the step before left them. Rows
    that break a rule are reported, never removed. A run that stopped anywhere is
    simply run again: it loads the tables anew, and the same input gives the same
    results. Returns the row count of each result.
    """
    ns = Namespace(spark, namespace)
    write_tables(ns, open_tables(spark, folder))
    upsert_signups(ns, read_signups(spark, folder))
    ns.replace(VIOLATIONS_TABLE, violation_report(catalog_tables(ns)))
    run_detection_job(ns, RUN_TS)
    register_views(ns)
    rebuild_graph(ns, graph_to_store(catalog_tables(ns)))

    results = {name: name for name in [s.name for s in CORE_TABLES] + [VIOLATIONS_TABLE, *REPORT_VIEWS]} | GRAPH_TABLES
    counts = [ns.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count") for name, table in results.items()]
    return reduce(DataFrame.unionByName, counts)
