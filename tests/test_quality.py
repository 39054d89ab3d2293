"""Integrity checks: each planted fault is reported once, clean data gives none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import quality as q
from fraudlens.schema import SPECS
from fraudlens.sources.raw import FraudTables, open_tables


@pytest.fixture(scope="module")
def clean(spark) -> FraudTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, SPECS[name].schema)

    return FraudTables(
        customers=frame(
            "customers",
            [("c1", "Ana", "ana@example.com", dt.date(2020, 1, 1), 60), ("c2", "Bo", "bo@example.com", dt.date(2020, 1, 1), None)],
        ),
        accounts=frame("accounts", [("a1", "c1", "Savings", Decimal("1.00")), ("a2", None, "Checking", None)]),
        devices=frame("devices", [("d1", "Mobile", "10.0.0.1"), ("d2", None, None)]),
        customer_devices=frame("customer_devices", [("c1", "d1"), ("c2", "d2")]),
        transactions=frame(
            "transactions",
            [
                ("t1", "a1", "c1", "d1", Decimal("5.00"), "Amazon", "NY", dt.datetime(2024, 1, 1), False, None),
                ("t2", None, None, None, Decimal("-5.00"), None, None, dt.datetime(2024, 1, 2), None, None),
            ],
        ),
        fraud_alerts=frame("fraud_alerts", [("x1", "t1", "Moderate", "note", None), ("x2", None, None, None, None)]),
    )


def test_clean_tables_give_no_violations(clean):
    assert q.violation_report(clean).count() == 0
    _, report = q.quarantine(clean)
    assert report.count() == 0


def _planted(spark, tiny):
    """The sample tables with one fault of each kind planted on chosen rows."""
    db = open_tables(spark, tiny).distinct()
    cust = db.customers.orderBy("customer_id").limit(3).collect()
    tx = db.transactions.where(F.col("customer_id").isNotNull()).orderBy("transaction_id").limit(3).collect()
    c_null, c_dup, c_case = cust[0].customer_id, cust[1].customer_id, cust[2].customer_id
    t_fk, t_dev, t_long = tx[0].transaction_id, tx[1].transaction_id, tx[2].transaction_id
    customers = (
        db.customers.withColumn(
            "email", F.when(F.col("customer_id") == c_null, F.lit(None)).otherwise(F.col("email"))
        )
        .unionByName(db.customers.where(F.col("customer_id") == c_dup))
        .unionByName(
            db.customers.where(F.col("customer_id") == c_case).select(
                F.lit("planted-copy").alias("customer_id"),
                "name",
                F.upper("email").alias("email"),
                "join_date",
                "risk_score",
            )
        )
    )
    transactions = db.transactions.withColumns(
        {
            "account_id": F.when(F.col("transaction_id") == t_fk, F.lit("missing")).otherwise(F.col("account_id")),
            "device_id": F.when(F.col("transaction_id") == t_dev, F.lit("planted-device")).otherwise(
                F.col("device_id")
            ),
            "merchant": F.when(F.col("transaction_id") == t_long, F.lit("m" * 101)).otherwise(F.col("merchant")),
        }
    )
    planted = db.with_tables(customers=customers, transactions=transactions)
    return planted, dict(c_null=c_null, c_dup=c_dup, c_case=c_case, t_fk=t_fk, t_dev=t_dev, t_long=t_long)


def test_each_planted_fault_is_reported(spark, tiny):
    db, k = _planted(spark, tiny)
    base = {tuple(r) for r in q.violation_report(open_tables(spark, tiny)).collect()}
    got = [tuple(r) for r in q.violation_report(db).collect()]
    assert len(got) == len(set(got))
    new = set(got) - base
    assert ("customers", "not_null:email", k["c_null"]) in new
    assert ("customers", "unique:customer_id", k["c_dup"]) in new
    assert ("transactions", "fk:account_id", k["t_fk"]) in new
    assert ("transactions", "fk:device_id", k["t_dev"]) in new
    assert ("transactions", "fk:customer_id,device_id", k["t_dev"]) in new
    assert ("transactions", "length:merchant", k["t_long"]) in new
    assert any(r[1] == "unique:email" for r in new)


def test_unique_counts_occurrences(spark, tiny):
    db, k = _planted(spark, tiny)
    rows = q.check_unique(db.customers, "customers").where(F.col("row_key") == k["c_dup"]).collect()
    assert [(r.rule, r.occurrences) for r in rows] == [("unique:customer_id", 2)]


def test_domains_report_length_in_characters(spark):
    df = spark.createDataFrame(
        [("c1", "é" * 100, "a@x", dt.date(2020, 1, 1), 1), ("c2", "é" * 101, "b@x", dt.date(2020, 1, 1), 1)],
        SPECS["customers"].schema,
    )
    rows = q.check_domains(df, "customers").collect()
    assert [(r.row_key, r.rule, r.length) for r in rows] == [("c2", "length:name", 101)]


def test_quarantine_keeps_rows_whose_reference_is_quarantined(spark, tiny):
    db, k = _planted(spark, tiny)
    # Exact repeats load once and are no violation, so the input is distinct.
    clean, report = q.quarantine(db.distinct(("customers", "transactions")))
    bad = {(r.table_name, r.row_key): r.rules for r in report.collect()}
    assert bad[("customers", k["c_null"])] == ["not_null:email"]
    assert "unique:customer_id" not in bad.get(("customers", k["c_dup"]), [])
    kept = {r.customer_id for r in clean.customers.collect()}
    assert k["c_null"] not in kept
    loaded = {r.transaction_id for r in clean.transactions.collect()}
    assert k["t_fk"] not in loaded and k["t_long"] not in loaded


def test_apply_defaults_fills_only_missing_columns(spark):
    df = spark.createDataFrame([("c1", None, "a@x", dt.date(2020, 1, 1))], "customer_id STRING, name STRING, email STRING, join_date DATE")
    row = q.apply_defaults(df, "customers").collect()[0]
    assert row.risk_score == 50 and row.name is None
    with_null = spark.createDataFrame(
        [("c1", "n", "a@x", dt.date(2020, 1, 1), None)], SPECS["customers"].schema
    )
    assert q.apply_defaults(with_null, "customers").collect()[0].risk_score is None
    alert = spark.createDataFrame([("x1", "t1")], "alert_id STRING, transaction_id STRING")
    ts = dt.datetime(2026, 1, 5, 2, 0)
    assert q.apply_defaults(alert, "fraud_alerts", ts).collect()[0].created_at == ts
