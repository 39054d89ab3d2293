"""Seeded draws: exact, repeatable at any partitioning, and uniform."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudlens.functions.columns import seeded_uniform
from fraudlens.operators import quality as q
from fraudlens.operators import synthetic as syn
from fraudlens.sources.raw import FraudTables, open_tables

RUN_TS = dt.datetime(2026, 1, 5, 2, 0, 0)


@pytest.fixture(scope="module")
def db(spark, tiny):
    return open_tables(spark, tiny).distinct()


def test_dense_index_equals_one_row_number(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id").cast("string"))
    u = seeded_uniform(1, "t", F.col("k"))
    indexed, sizes = syn.dense_index(df, u, ["k"], buckets=16)
    exact = df.withColumn("idx", F.row_number().over(Window.orderBy(u, "k")) - 1)
    assert sorted(indexed.select("k", "idx").collect()) == sorted(exact.select("k", "idx").collect())
    assert sizes.collect()[0]["size"] == 5000


def test_grouped_dense_index_handles_a_hot_group(spark):
    # One group holds most rows, as one customer's terminals might.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        F.col("id").cast("string").alias("m"),
    )
    u = seeded_uniform(1, "t", F.col("g"), F.col("m"))
    indexed, sizes = syn.dense_index(df, u, ["m"], groups=["g"], buckets=8)
    exact = df.withColumn("idx", F.row_number().over(Window.partitionBy("g").orderBy(u, "m")) - 1)
    assert sorted(indexed.select("g", "m", "idx").collect()) == sorted(exact.select("g", "m", "idx").collect())
    assert {r.g: r.size for r in sizes.collect()}["hot"] == 2000


def test_draws_do_not_depend_on_partitioning(spark, db):
    reqs = spark.range(1, 400).withColumnRenamed("id", "request_id")
    a = syn.generate_transactions(db.accounts, db.customer_devices, reqs, 3, RUN_TS)
    b = syn.generate_transactions(
        db.accounts.repartition(7), db.customer_devices.repartition(3), reqs.repartition(5), 3, RUN_TS
    )
    assert sorted(a.collect()) == sorted(b.collect())


def test_account_draws_are_roughly_uniform(spark):
    pool = spark.range(0, 10).select(F.col("id").cast("string").alias("account_id"), F.lit("c").alias("customer_id"))
    reqs = spark.range(1, 20001).withColumnRenamed("id", "request_id")
    counts = Counter(r.account_id for r in syn.draw_accounts(pool, reqs, 9).collect())
    assert set(counts) == {str(i) for i in range(10)}
    assert all(1700 < c < 2300 for c in counts.values())


def test_device_draw_stays_within_the_customers_links(spark, db):
    drawn = syn.draw_device_per_customer(db.customers, db.customer_devices, 5)
    pairs = {(r.customer_id, r.device_id) for r in db.customer_devices.collect()}
    owners = {c for c, _ in pairs}
    for r in drawn.collect():
        if r.customer_id in owners:
            assert (r.customer_id, r.device_id) in pairs
        else:
            assert r.device_id is None
    assert drawn.count() == db.customers.select("customer_id").distinct().count()


def test_generated_tables_pass_the_checks(spark):
    customers = syn.pseudonymize_customers(syn.generate_customers(spark, 60, 4, RUN_TS), 4)
    accounts = syn.provision_accounts(customers, spark.createDataFrame([], "account_id STRING, customer_id STRING, account_type STRING, balance DECIMAL(12,2)"), 4)
    devices = syn.generate_devices(spark, 120, 4)
    links = syn.assign_devices(devices, customers, 4)
    reqs = spark.range(1, 301).withColumnRenamed("id", "request_id")
    tx = syn.generate_transactions(accounts, links, reqs, 4, RUN_TS)
    alerts = spark.createDataFrame([], "alert_id STRING, transaction_id STRING, severity STRING, description STRING, created_at TIMESTAMP_NTZ")
    db = FraudTables(customers, accounts, devices, links, tx, alerts)
    assert q.violation_report(db).count() == 0
    assert accounts.count() == 60 and links.count() == 120 and tx.count() == 300
    assert customers.where(F.col("name").startswith("AutoName_")).count() == 60


def test_generated_values_stay_in_range(spark, db):
    reqs = spark.range(1, 2001).withColumnRenamed("id", "request_id")
    tx = syn.generate_transactions(db.accounts, db.customer_devices, reqs, 8, RUN_TS)
    s = tx.agg(
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.sum(F.when(F.col("is_flagged") != (F.col("amount") > 4000), 1).otherwise(0)).alias("bad_flags"),
    ).collect()[0]
    assert s.lo >= 100 and s.hi <= 6100
    assert s.first >= RUN_TS - dt.timedelta(days=29) and s.last <= RUN_TS
    assert s.bad_flags == 0
    assert tx.select("transaction_id").distinct().count() == 2000


def test_identities_use_each_lookup_row_once(spark, tiny, db):
    lookup = spark.read.parquet(f"{tiny}/identity_lookup.parquet")
    renamed = syn.assign_identities(db.customers, lookup, 11)
    n = min(db.customers.count(), lookup.count())
    used = renamed.join(lookup.select("name", "email"), ["name", "email"], "left_semi")
    assert used.count() == n
    assert renamed.count() == db.customers.count()


def test_probes_cover_each_tier(spark, db):
    probes = syn.inject_probe_transactions(db.accounts, db.customer_devices, 2, RUN_TS).collect()
    assert sorted(str(p.amount) for p in probes) == ["5000.00", "7000.00", "9000.00"]
    assert all(p.is_flagged and p.merchant == "SeverityTestMerchant" for p in probes)
