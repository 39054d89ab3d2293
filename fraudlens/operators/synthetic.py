"""Seeded synthetic data and random maintenance, as set-based jobs.

Every random value is :func:`~fraudlens.functions.columns.seeded_uniform` of
the row's own key, so results are the same at any partitioning and on any
task retry. Uniform draws use a *dense index*: rows numbered 0..n-1 in hash
order without a global single-partition window (see :func:`dense_index`),
then an equi-join on ``floor(u * n)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudlens.config import DEFAULT_RULES, DetectionRules
from fraudlens.functions.columns import hash_hex, pick, seeded_uniform, stable_uuid
from fraudlens.operators.detection import flag_on_ingest
from fraudlens.schema import TRANSACTIONS

# Hash buckets of the dense index for each shuffle partition, so that the
# numbering uses every task and evens out the buckets' sizes.
BUCKETS_PER_PARTITION = 4

MERCHANTS = ["Amazon", "eBay", "Walmart", "Target"]
LOCATIONS = ["NY", "CA", "TX", "FL"]


def dense_index(
    df: DataFrame,
    order: Column,
    tie: Sequence[str],
    groups: Sequence[str] = (),
    buckets: int | None = None,
    name: str = "idx",
) -> tuple[DataFrame, DataFrame]:
    """Number rows 0..n-1 (within each group) by ``(order, *tie)``.

    ``order`` must be a uniform value in [0, 1). Rows go to ``buckets``
    buckets by ``floor(order * buckets)``, which preserves the order; each
    bucket is numbered with a window partitioned by (group, bucket), and the
    running total of the smaller buckets is added. The result equals one
    ``row_number`` over each whole group, but no task holds more than a
    bucket, even for a group with a third of all rows. The number of buckets
    follows the session's shuffle partitions and does not change the result.

    Returns the indexed rows (column ``name``) and the group sizes (column
    ``size``; one row when ungrouped).
    """
    g = list(groups)
    buckets = buckets or BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = df.withColumn("_u", order).withColumn(
        "_b", F.least(F.floor(F.col("_u") * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
    )
    sizes = ranked.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*[F.col(c) for c in g]).orderBy("_b") if g else Window.orderBy("_b")
    offsets = sizes.withColumn("_off", F.sum("_n").over(w_off) - F.col("_n")).drop("_n")
    if not g:
        # At most ``buckets`` rows: a proven bound, so broadcast is safe.
        offsets = F.broadcast(offsets)
    w_in = Window.partitionBy(*[F.col(c) for c in g], "_b").orderBy("_u", *tie)
    indexed = (
        ranked.withColumn("_r", F.row_number().over(w_in))
        .join(offsets, [*g, "_b"])
        .withColumn(name, (F.col("_off") + F.col("_r") - F.lit(1)).cast("bigint"))
        .drop("_u", "_b", "_r", "_off")
    )
    group_sizes = sizes.groupBy(*g).agg(F.sum("_n").cast("bigint").alias("size"))
    return indexed, group_sizes


def draw_rows(
    requests: DataFrame,
    request_key: str,
    pool: DataFrame,
    pool_key: str,
    seed,
    purpose: str = "draw",
) -> DataFrame:
    """One uniform draw from ``pool`` per request, with replacement.

    The pool is numbered by :func:`dense_index`; each request takes index
    ``floor(u * n)`` with ``u`` seeded by its own key. The pool's size is
    summed from the bucket table. Adaptive execution broadcasts a pool that
    proves small and splits the requests of a hot index. Requests keep their columns and gain the
    pool's; an empty pool gives NULLs.
    """
    indexed, size = dense_index(
        pool, seeded_uniform(seed, f"{purpose}:pool", F.col(pool_key)), [pool_key], name="_idx"
    )
    n = size.collect()
    total = int(n[0]["size"]) if n and n[0]["size"] is not None else 0
    if total == 0:
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in pool.schema.fields]
        return requests.select("*", *extra)
    target = F.floor(seeded_uniform(seed, purpose, F.col(request_key)) * F.lit(total)).cast("bigint")
    return (
        requests.withColumn("_idx", target)
        .join(indexed, "_idx", "left")
        .drop("_idx")
    )


def draw_per_group(
    requests: DataFrame,
    request_key: str,
    pool: DataFrame,
    group: str,
    member: str,
    seed,
    purpose: str = "member",
) -> DataFrame:
    """For each request, one uniform draw of ``member`` from its own group.

    ``pool`` holds ``(group, member)`` rows, distinct. A request whose group
    has no member gets NULL. The pool is numbered per group with the
    bucketed dense index, so a group holding a third of the pool is still
    spread over many tasks.
    """
    indexed, sizes = dense_index(
        pool.select(group, member),
        seeded_uniform(seed, f"{purpose}:pool", F.col(group), F.col(member)),
        [member],
        groups=[group],
        name="_idx",
    )
    sizes = sizes.withColumnRenamed("size", "_size")
    u = seeded_uniform(seed, purpose, F.col(request_key))
    chosen = (
        requests.join(sizes, group, "left")
        .withColumn("_idx", F.floor(u * F.col("_size")).cast("bigint"))
        .join(indexed, [group, "_idx"], "left")
        .drop("_idx", "_size")
    )
    return chosen


def generate_customers(
    spark: SparkSession, n: int = 25, seed=0, run_ts: dt.datetime | None = None
) -> DataFrame:
    """``n`` placeholder customers: ``Customer_<i>``, joined 0-99 days ago, risk 50-99."""
    run_ts = run_ts or dt.datetime.now()
    i = F.col("id")
    return spark.range(1, n + 1).select(
        stable_uuid(seed, "customer", i).alias("customer_id"),
        F.concat(F.lit("Customer_"), i.cast("string")).alias("name"),
        F.concat(F.lit("customer"), i.cast("string"), F.lit("@example.com")).alias("email"),
        F.date_sub(
            F.lit(run_ts.date()), F.floor(seeded_uniform(seed, "join", i) * 100).cast("int")
        ).alias("join_date"),
        (F.floor(seeded_uniform(seed, "risk", i) * 50) + 50).cast("int").alias("risk_score"),
    )


def pseudonymize_customers(
    customers: DataFrame, seed=0, width: int = 8, pattern: str = "Customer_%"
) -> DataFrame:
    """Placeholder names (``LIKE pattern``, any case) get random stand-ins.

    Name becomes ``AutoName_<width hex>``, e-mail ``<width other hex>@example.uk``;
    both digits come from the customer's id, so a rerun gives the same values.
    The short hex may collide, which the unique e-mail check reports.
    """
    hit = F.col("name").ilike(pattern)
    name_hex = F.substring(hash_hex(seed, "pseudonym:name", F.col("customer_id")), 1, width)
    mail_hex = F.substring(hash_hex(seed, "pseudonym:email", F.col("customer_id")), 1, width)
    return customers.withColumns(
        {
            "name": F.when(hit, F.concat(F.lit("AutoName_"), name_hex)).otherwise(F.col("name")),
            "email": F.when(hit, F.concat(mail_hex, F.lit("@example.uk"))).otherwise(F.col("email")),
        }
    )


def provision_accounts(customers: DataFrame, accounts: DataFrame, seed=0) -> DataFrame:
    """One new account for each customer without one.

    Savings or Checking at even odds, balance uniform 1000.00-10000.00. An
    account with a NULL owner blocks nobody (an anti join, not ``NOT IN``).
    """
    owners = accounts.select("customer_id").where(F.col("customer_id").isNotNull())
    cid = F.col("customer_id")
    return (
        customers.select("customer_id")
        .distinct()
        .join(owners, "customer_id", "left_anti")
        .select(
            stable_uuid(seed, "account", cid).alias("account_id"),
            cid,
            F.when(seeded_uniform(seed, "account_type", cid) < 0.5, F.lit("Savings"))
            .otherwise(F.lit("Checking"))
            .alias("account_type"),
            F.round(seeded_uniform(seed, "balance", cid) * 9000 + 1000, 2)
            .cast("decimal(12,2)")
            .alias("balance"),
        )
    )


def generate_devices(spark: SparkSession, n: int = 50, seed=0) -> DataFrame:
    """``n`` devices: Mobile or Laptop at even odds, IPv4 octets 0-254."""
    i = F.col("id")
    octets = [
        F.floor(seeded_uniform(seed, f"ip{k}", i) * 255).cast("int").cast("string") for k in range(4)
    ]
    return spark.range(1, n + 1).select(
        stable_uuid(seed, "device", i).alias("device_id"),
        F.when(seeded_uniform(seed, "device_type", i) < 0.5, F.lit("Mobile"))
        .otherwise(F.lit("Laptop"))
        .alias("device_type"),
        F.concat_ws(".", *octets).alias("ip_address"),
    )


def assign_devices(devices: DataFrame, customers: DataFrame, seed=0) -> DataFrame:
    """Link every device to one customer drawn uniformly with replacement."""
    pool = customers.select("customer_id").distinct()
    return draw_rows(devices.select("device_id"), "device_id", pool, "customer_id", seed, "owner").select(
        "customer_id", "device_id"
    )


def draw_accounts(accounts: DataFrame, requests: DataFrame, seed=0) -> DataFrame:
    """One account per request (``request_id``), with its owner.

    The requests keep their own columns and gain ``account_id`` and
    ``customer_id``.
    """
    pool = accounts.select("account_id", "customer_id")
    return draw_rows(requests, "request_id", pool, "account_id", seed, "account").select(
        *requests.columns, "account_id", "customer_id"
    )


def draw_device_per_customer(customers: DataFrame, links: DataFrame, seed=0) -> DataFrame:
    """For each customer one of its linked devices, or NULL if it has none."""
    reqs = customers.select("customer_id").distinct()
    pool = links.select("customer_id", "device_id").distinct()
    return draw_per_group(reqs, "customer_id", pool, "customer_id", "device_id", seed, "device").select(
        "customer_id", "device_id"
    )


def _transactions_on_draws(
    requests: DataFrame, accounts: DataFrame, links: DataFrame, seed
) -> DataFrame:
    """Requests with a drawn account, its owner and a device of that owner."""
    with_account = draw_accounts(accounts, requests, seed)
    pool = links.select("customer_id", "device_id").distinct()
    return draw_per_group(
        with_account, "request_id", pool, "customer_id", "device_id", seed, "device"
    )


def generate_transactions(
    accounts: DataFrame,
    links: DataFrame,
    requests: DataFrame,
    seed=0,
    run_ts: dt.datetime | None = None,
    rules: DetectionRules = DEFAULT_RULES,
) -> DataFrame:
    """One random transaction per request (``request_id``).

    Account drawn from all accounts, device from its owner's links, amount
    100.00-6100.00, one of four merchants and locations, 0-29 whole days
    before ``run_ts`` at the same time of day, flagged on arrival.
    """
    run_ts = run_ts or dt.datetime.now()
    r = F.col("request_id")
    base = _transactions_on_draws(requests, accounts, links, seed)
    days = F.floor(seeded_uniform(seed, "age", r) * 30).cast("int")
    tx = base.select(
        stable_uuid(seed, "transaction", r).alias("transaction_id"),
        "account_id",
        "customer_id",
        "device_id",
        F.round(seeded_uniform(seed, "amount", r) * 6000 + 100, 2).cast("decimal(12,2)").alias("amount"),
        pick(MERCHANTS, seeded_uniform(seed, "merchant", r)).alias("merchant"),
        pick(LOCATIONS, seeded_uniform(seed, "location", r)).alias("location"),
        F.timestamp_add("DAY", -days, F.lit(run_ts).cast("timestamp_ntz")).alias("timestamp"),
        F.lit(None).cast("boolean").alias("is_flagged"),
        F.lit(None).cast("string").alias("reason"),
    )
    return flag_on_ingest(tx, rules)


def assign_identities(customers: DataFrame, lookup: DataFrame, seed=0) -> DataFrame:
    """Customers in a seeded random order take the lookup row of their position.

    The customer at position r (from 1) takes ``name`` and ``email`` of the
    lookup row with ``row_num`` r; customers past the end keep theirs.
    """
    indexed, _ = dense_index(
        customers,
        seeded_uniform(seed, "identity", F.col("customer_id")),
        ["customer_id"],
        name="_pos",
    )
    names = lookup.select(
        F.col("row_num").cast("bigint").alias("_pos"),
        F.col("name").alias("_name"),
        F.col("email").alias("_email"),
        F.lit(True).alias("_hit"),
    )
    return (
        indexed.withColumn("_pos", F.col("_pos") + F.lit(1))
        .join(names, "_pos", "left")
        .withColumns(
            {
                "name": F.when(F.col("_hit"), F.col("_name")).otherwise(F.col("name")),
                "email": F.when(F.col("_hit"), F.col("_email")).otherwise(F.col("email")),
            }
        )
        .select(*customers.columns)
    )


PROBE_AMOUNTS = (Decimal("5000.00"), Decimal("7000.00"), Decimal("9000.00"))


def inject_probe_transactions(
    accounts: DataFrame,
    links: DataFrame,
    seed=0,
    run_ts: dt.datetime | None = None,
    amounts: Sequence[Decimal] = PROBE_AMOUNTS,
) -> DataFrame:
    """One pre-flagged probe transaction per amount, on a drawn account and device.

    Merchant 'SeverityTestMerchant', location 'SeverityCity', time ``run_ts``,
    reason 'Inserted for severity test'. They exercise each severity tier.
    """
    run_ts = run_ts or dt.datetime.now()
    spark = accounts.sparkSession
    requests = spark.createDataFrame(
        [(i + 1, Decimal(a)) for i, a in enumerate(amounts)], "request_id BIGINT, amount DECIMAL(12,2)"
    )
    drawn = _transactions_on_draws(requests, accounts, links, seed)
    return drawn.select(
        stable_uuid(seed, "probe", F.col("request_id"), F.lit(run_ts.isoformat())).alias("transaction_id"),
        "account_id",
        "customer_id",
        "device_id",
        "amount",
        F.lit("SeverityTestMerchant").alias("merchant"),
        F.lit("SeverityCity").alias("location"),
        F.lit(run_ts).cast("timestamp_ntz").alias("timestamp"),
        F.lit(True).alias("is_flagged"),
        F.lit("Inserted for severity test").alias("reason"),
    ).select(*TRANSACTIONS.columns)
