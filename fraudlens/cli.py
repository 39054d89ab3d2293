"""Run one job over a landing folder and write its result.

    python -m fraudlens validate_fraud_tables /landing/2026-01-10 /reports/violations
    spark-submit --py-files fraudlens.zip fraudlens/__main__.py alert_details IN OUT

The session comes from :func:`fraudlens.session.build_session`; jobs that
persist tables need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import behaviour, customers, daily, detection, follow_up, graph, loading, quality, reports, synthetic
from fraudlens.session import build_session
from fraudlens.streaming import jobs as streams


def _jobs(*modules: ModuleType) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The modules' public functions that take a session and a landing folder, by name."""
    found = {}
    for module in modules:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            takes = list(inspect.signature(job).parameters)[:2]
            result = inspect.signature(job).return_annotation
            if job.__module__ == module.__name__ and takes == ["spark", "folder"] and result == "DataFrame" and not name.startswith(("_", "read_")):
                found[name] = job
    return found


JOBS = _jobs(behaviour, customers, daily, detection, follow_up, graph, loading, quality, reports, synthetic, streams)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="fraudlens", description="Run a fraudlens job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS), help="the job to run")
    parser.add_argument("folder", help="landing folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument(
        "--mode", default="errorifexists", help="save mode: errorifexists, overwrite, append or ignore"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting for the session, such as spark.checkpoint.dir=hdfs:///shared/fraudlens",
    )
    return parser.parse_args(argv)


def _settings(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep or not key:
            raise SystemExit(f"--conf expects KEY=VALUE, got {pair!r}")
        out[key] = value
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line; write its result to ``output``."""
    args = parse_args(argv)
    spark = spark or build_session(**_settings(args.conf))
    JOBS[args.job](spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)
