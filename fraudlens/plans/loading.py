"""Loading raw tables into persisted tables, merging batches, upserting sign-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import email_key
from fraudlens.operators.quality import apply_defaults, quarantine_report, without_quarantined
from fraudlens.operators.text_feeds import split_by_type, type_violations
from fraudlens.schema import CORE_TABLES, CUSTOMER_SIGNUPS, SPECS, TRANSACTIONS
from fraudlens.sources.catalog import DEFAULT_NAMESPACE, MONTHLY_TABLES, Namespace, month_of, with_month
from fraudlens.sources.raw import (
    FraudTables,
    distinct_rows,
    open_tables,
    read_table,
    table_path,
)
from fraudlens.sources.shared import stored


def create_tables(ns: Namespace) -> None:
    """Create each of the six tables, empty and typed, unless it exists."""
    for spec in CORE_TABLES:
        ns.create(spec.name)


def distinct_as_stored(df: DataFrame, name: str) -> DataFrame:
    """Each exact row once, lying in tasks as its table is stored.

    Copies share their event time, so ranges of time hold all copies of a row. One
    shuffle thus removes repeats and gives each task the rows of one month or few.
    """
    if name not in MONTHLY_TABLES:
        return distinct_rows(df, name)
    return df.repartitionByRange(MONTHLY_TABLES[name], *SPECS[name].key).dropDuplicates()


def write_tables(ns: Namespace, raw: FraudTables, tables: tuple[str, ...] | None = None) -> None:
    """Replace each raw table (or each of ``tables``), each exact row once."""
    for name, df in raw.items():
        if tables is None or name in tables:
            ns.replace(name, with_month(name, distinct_as_stored(df, name)))


def load_tables(ns: Namespace, raw: FraudTables) -> DataFrame:
    """Load the raw tables, each exact row once.

    Rows are not trimmed, re-cased or checked (checks are separate jobs). A
    rerun replaces rather than doubles, and until a table's new rows are
    complete its old ones stay current.
    Returns ``(table_name, rows_read, rows_loaded)``.
    """
    write_tables(ns, raw)
    parts = []
    for name, df in raw.items():
        read = df.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        loaded = ns.read(name).agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("table_name", F.lit(name))
        parts.append(read.join(loaded, "table_name"))
    return reduce(DataFrame.unionByName, parts).select("table_name", "rows_read", "rows_loaded")


def catalog_tables(ns: Namespace) -> FraudTables:
    """The current six tables of a namespace."""
    return FraudTables(**{s.name: ns.read(s.name) for s in CORE_TABLES})


def loaded(
    spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE, tables: tuple[str, ...] | None = None
) -> Namespace:
    """The namespace after loading a landing folder into it.

    Only ``tables`` (default: all six) are loaded, so a job pays for the
    tables it reads and no others.
    """
    ns = Namespace(spark, namespace)
    write_tables(ns, open_tables(spark, folder), tables)
    return ns


def first_arrivals(batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row per ``key`` by the ``order`` columns (arrival position).

    ``min_by`` over a struct is a partial aggregate, so even a key delivered
    millions of times is reduced map-side before the shuffle.
    """
    value_cols = [c for c in batch.columns if c not in order and c != key]
    return (
        batch.groupBy(key)
        .agg(F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_row"))
        .select(key, "_row.*")
    )


def merge_transactions(ns: Namespace, batch: DataFrame, order: list[str]) -> DataFrame:
    """Insert-only merge of a landing batch into ``transactions``; returns the rows inserted.

    Each id is inserted once: the first arrival wins within the batch, and an
    id already in the target is skipped. Values are stored as delivered.
    Merging the same batch again, or after a stop, adds only what is missing.

    Deliveries of one id are copies of one row, and no job changes a stored
    event time, so a stored copy lies in the same month as the arriving one:
    only the months the batch touches (one per calendar month, so few) are
    read from the target, not its whole history.
    """
    months = [r[0] for r in batch.select(month_of(F.col("timestamp"))).distinct().collect()]
    known = ns.read("transactions", months).select("transaction_id")
    new = first_arrivals(batch, "transaction_id", order).join(known, "transaction_id", "left_anti")
    new = stored(new.select(*TRANSACTIONS.columns), "merged-transactions")
    ns.append("transactions", new)
    return new


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """A landing batch of transactions with its arrival position.

    Stored order is arrival order: the position is (file, row in file).
    """
    return (
        spark.read.schema(TRANSACTIONS.schema)
        .parquet(path)
        .select(
            *TRANSACTIONS.columns,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row_index"),
        )
    )


def upsert_signups(ns: Namespace, signups: DataFrame) -> DataFrame:
    """Insert sign-ups with a new e-mail into ``customers``; quarantine NULL e-mails.

    The e-mail key is lower case without trailing blanks (leading blanks
    count). A sign-up is inserted if no existing customer has its key and it
    is the first sign-up with that key by ``(signed_up_at, signup_id)``. The
    inserted row gets the default risk score. Running again inserts nothing,
    because the inserted e-mails then exist.
    """
    ns.replace("signup_quarantine", signups.where(F.col("email").isNull()))
    keyed = signups.where(F.col("email").isNotNull()).withColumn("_k", email_key(F.col("email")))
    first = keyed.groupBy("_k").agg(
        F.min(F.struct("signed_up_at", "signup_id", "customer_id", "name", "email", "join_date")).alias("_s")
    )
    existing = (
        ns.read("customers").where(F.col("email").isNotNull()).select(email_key(F.col("email")).alias("_k"))
    )
    new = first.join(existing, "_k", "left_anti").select("_s.*")
    ns.append("customers", apply_defaults(new, "customers"))
    return ns.read("customers")


def strict_load(ns: Namespace, raw: FraudTables, strict: bool = True) -> DataFrame:
    """Load only rows that break no rule; set the others aside.

    Exact repeats load once and are no violation. The quarantine is written
    first; a strict run then fails if it is not empty, before any table is
    loaded. Otherwise the clean rows of the six tables are loaded. Returns
    the quarantine ``(table_name, row_key, rules)``.
    """
    # Each distinct table is written once; every rule then reads that copy.
    db = FraudTables(**{name: stored(distinct_as_stored(df, name), "staged", name, compression="zstd") for name, df in raw.items()})
    ns.replace("quarantine", quarantine_report(db))
    result = ns.read("quarantine")
    if strict and not result.isEmpty():
        raise ValueError("strict load: rows broke integrity rules; see the quarantine table")
    for name, df in without_quarantined(db, result).items():
        ns.replace(name, with_month(name, df))
    return result


def load_text(ns: Namespace, feeds: dict[str, DataFrame]) -> DataFrame:
    """Load tables whose columns all arrive as text, each exact row once.

    ``feeds`` maps table names to rows of text. Rows whose values all fit their
    declared types become the table; the others are kept as text in
    ``<table>_set_aside``, so they can be mended and loaded later. Those are
    written first: a run that stops midway loses no row, and a rerun gives the
    same tables. Returns the values that don't fit, see :func:`type_violations`.
    """
    found = []
    for name, rows in feeds.items():
        # Rows are compared once; both tables are then written from that copy.
        good, bad = split_by_type(stored(distinct_as_stored(rows, name), "text-feed", name, compression="zstd"), SPECS[name])
        ns.replace(f"{name}_set_aside", bad)
        ns.replace(name, with_month(name, good))
        found.append(type_violations(ns.read(f"{name}_set_aside"), SPECS[name]))
    return reduce(DataFrame.unionByName, found)


def read_text_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six tables of a folder of text exports: JSON lines in ``<table>.json``, every value a string or null.

    A line that is not JSON ends the job, since its row could not be set aside.
    """
    return {
        spec.name: spark.read.schema(", ".join(f"`{c}` string" for c in spec.columns)).json(f"{folder.rstrip('/')}/{spec.raw_name}.json", mode="FAILFAST")
        for spec in CORE_TABLES
    }


# -- folder-level jobs --------------------------------------------------------


def load_fraud_tables(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load the six raw tables into the catalog, such as ``fraud.transactions``; report rows read and loaded."""
    return load_tables(Namespace(spark, namespace), open_tables(spark, folder))


def load_text_feeds(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load text exports into typed tables; report the values that don't fit their type."""
    return load_text(Namespace(spark, namespace), read_text_feeds(spark, folder))


def ingest_transactions(spark: SparkSession, folder: str, namespace: str = "fraud_ingest") -> DataFrame:
    """Merge the landing batch of transactions into a table that starts empty."""
    ns = Namespace(spark, namespace)
    ns.replace("transactions", spark.createDataFrame([], TRANSACTIONS.schema))
    merge_transactions(ns, read_arrivals(spark, table_path(folder, TRANSACTIONS.raw_name)), ["_file", "_row_index"])
    return ns.read("transactions")


def upsert_customer_signups(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Insert new-e-mail sign-ups into the loaded customers table."""
    return upsert_signups(loaded(spark, folder, namespace, ("customers",)), read_signups(spark, folder))


def strict_load_with_quarantine(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load clean rows, return the quarantine (lenient mode, so it returns)."""
    return strict_load(Namespace(spark, namespace), open_tables(spark, folder), strict=False)


def read_signups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, CUSTOMER_SIGNUPS.name), CUSTOMER_SIGNUPS)


def apply_defaults_to_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups shaped as customer rows; the missing risk score takes its default."""
    return apply_defaults(read_signups(spark, folder), "customers")


# -- the same results stated as DuckDB SQL over the raw tables ---------------

LOAD_FRAUD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {raw}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {raw})) AS rows_loaded"
    for name, raw in [
        ("customers", "customers"),
        ("accounts", "accounts"),
        ("devices", "devices"),
        ("customer_devices", "customer_devices"),
        ("transactions", "account_transactions"),
        ("fraud_alerts", "fraud_alerts"),
    ]
)

# Repeated deliveries are identical rows, so the first arrival of each id is
# its distinct row.
INGEST_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM account_transactions"

UPSERT_CUSTOMER_SIGNUPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
s AS (
  SELECT *, lower(rtrim(email)) AS k,
         row_number() OVER (PARTITION BY lower(rtrim(email)) ORDER BY signed_up_at, signup_id) AS rn
  FROM customer_signups WHERE email IS NOT NULL)
SELECT customer_id, name, email, join_date, risk_score FROM c
UNION ALL
SELECT customer_id, name, email, join_date, 50 AS risk_score FROM s
WHERE rn = 1 AND k NOT IN (SELECT lower(rtrim(email)) FROM c WHERE email IS NOT NULL)"""

APPLY_DEFAULTS_SQL = "SELECT customer_id, name, email, join_date, 50 AS risk_score FROM customer_signups"
