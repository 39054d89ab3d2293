"""Reading the raw landing tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schema import CORE_TABLES, SPECS, TableSpec

# Columns each table is hash-partitioned on when its exact copies are removed:
# the table's own key, which no two different rows share, so no partition can
# hold more than the copies of one row. For most tables it is also the key the
# following joins use, so the de-duplication shuffle is the only shuffle those
# joins need on that side. Links are partitioned on the pair, not on the
# device, because one shared terminal may be linked to very many customers,
# and alerts on their own id, because many may lack a transaction id.
_DISTINCT_ON = {
    "customers": ("customer_id",),
    "accounts": ("account_id",),
    "devices": ("device_id",),
    "customer_devices": ("customer_id", "device_id"),
    "transactions": ("transaction_id",),
    "fraud_alerts": ("alert_id",),
    "customer_signups": ("signup_id",),
    "identity_lookup": ("row_num",),
}

# Tables whose landing feed may deliver the same row twice. The other tables
# are keyed exports whose first column never repeats, so they hold no copies.
REPEATING_TABLES = ("customers", "customer_devices", "transactions")

# The landing feed promises that two rows with the same value here are exact
# copies of one row, so one row per key is the same as one per distinct row.
# Customers are compared as whole rows: joins on customer_id then shuffle both
# sides, and Spark can split a customer with very many transactions.
COPY_KEYS = {
    "customer_devices": ("customer_id", "device_id"),
    "transactions": ("transaction_id",),
}


def table_path(folder: str, name: str) -> str:
    """Path of a raw table inside a landing folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one table with its declared schema, columns in declared order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` (a spec name) from a landing folder."""
    spec = SPECS[name]
    return read_table(spark, table_path(folder, spec.raw_name), spec)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Keep each exact row once, whatever the data promises.

    The rows are hash-partitioned on the table's join key first; that
    partitioning satisfies the grouping on all columns, so the distinct costs
    one shuffle and leaves the frame partitioned for the joins that follow.
    Loads and integrity checks use this form, since they must not trust keys.
    """
    keys = _DISTINCT_ON.get(name)
    if not keys:
        return df.dropDuplicates()
    return df.repartition(*[F.col(k) for k in keys]).dropDuplicates()


def one_per_key(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries, relying on the landing promise that rows
    sharing a key are copies.

    ``dropDuplicates(key)`` becomes an aggregate of ``first()`` per key, so
    Catalyst prunes the columns the query does not use before the shuffle;
    a full-row distinct would shuffle every column. Filters and projections
    applied before this call also run before the shuffle.
    """
    keys = COPY_KEYS.get(name)
    if name in REPEATING_TABLES and not keys:
        return df.dropDuplicates()
    return df.dropDuplicates(list(keys)) if keys else df


@dataclass(frozen=True)
class FraudTables:
    """The six fraud tables as DataFrames (the ``db`` bundle)."""

    customers: DataFrame
    accounts: DataFrame
    devices: DataFrame
    customer_devices: DataFrame
    transactions: DataFrame
    fraud_alerts: DataFrame

    def with_tables(self, **frames: DataFrame) -> "FraudTables":
        return replace(self, **frames)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def distinct(self, names: tuple[str, ...] = REPEATING_TABLES) -> "FraudTables":
        """Drop repeated deliveries from the tables that may repeat rows.

        Uses the landing promise (see :func:`one_per_key`); for data that
        may break it, use :meth:`exact_distinct`.
        """
        return replace(self, **{n: one_per_key(getattr(self, n), n) for n in names})

    def exact_distinct(self, names: tuple[str, ...] = REPEATING_TABLES) -> "FraudTables":
        """Keep each exact row once, without trusting any key."""
        return replace(self, **{n: distinct_rows(getattr(self, n), n) for n in names})


def open_tables(spark: SparkSession, folder: str) -> FraudTables:
    """Read the six raw tables of a landing folder with declared schemas.

    ``transactions`` is read from ``account_transactions``. Rows are as
    delivered, including exact repeats; see :meth:`FraudTables.distinct`.
    """
    return FraudTables(**{s.name: read_raw(spark, folder, s.name) for s in CORE_TABLES})
