"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os
import tempfile

import pytest

from fraudlens import cli
from fraudlens.plans import quality


def test_runner_writes_the_job_result(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "not_null")
    cli.main(["check_not_null", tiny, out], spark=spark)
    written = spark.read.parquet(out)
    expected = quality.check_not_null(spark, tiny)
    assert written.columns == expected.columns
    assert sorted(written.collect()) == sorted(expected.collect())


def test_runner_knows_every_job():
    assert {"run_detection", "validate_fraud_tables", "detect_alerts_stream"} <= set(cli.JOBS)


def test_runner_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        cli.parse_args(["no_such_job", "in", "out"])


def test_settings_are_key_value_pairs():
    assert cli._settings(["spark.checkpoint.dir=/shared/x", "a=b=c"]) == {"spark.checkpoint.dir": "/shared/x", "a": "b=c"}
    with pytest.raises(SystemExit):
        cli._settings(["novalue"])
