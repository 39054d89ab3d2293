"""Integrity rules of the fraud tables, checked over whole tables.

A relational host rejects a bad row on write; Parquet enforces nothing. These
jobs find the rows that would have been rejected and report them as
``(table_name, rule, row_key, ...)``. Each check is one scan per table (NULL
and length rules are evaluated together and exploded), plus one aggregation
or anti join per key or reference.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import email_key, row_key
from fraudlens.operators.keys import with_keys, without_keys
from fraudlens.schema import CORE_TABLES, SPECS, TableSpec
from fraudlens.sources.raw import FraudTables
from fraudlens.sources.shared import stored

REPORT_COLUMNS = ["table_name", "rule", "row_key"]


def key_text(spec: TableSpec) -> Column:
    """A row's own key as text: its first column, or the pair for links."""
    if spec.name == "customer_devices":
        return row_key(F.col("customer_id"), F.col("device_id"))
    return row_key(F.col(spec.columns[0]))


def apply_defaults(df: DataFrame, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Shape ``df`` as rows of ``table``, filling only columns it lacks.

    A missing column takes its declared default (risk 50, balance 0.00, flag
    false, alert time ``run_ts``) or NULL; a NULL in a present column stays
    NULL. Columns that are not part of the table are dropped.
    """
    spec = SPECS[table]
    defaults = dict(spec.defaults)
    if table == "fraud_alerts" and run_ts is not None:
        defaults["created_at"] = run_ts
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _exploded(df: DataFrame, spec: TableSpec, tests: list[tuple[str, Column]], extra=None):
    """One scan: an array of the rules each row fails, exploded to rows."""
    fails = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in tests]), lambda x: x.isNotNull()
    )
    cols = [F.lit(spec.name).alias("table_name"), key_text(spec).alias("row_key"), fails.alias("_f")]
    if extra is not None:
        cols.append(extra)
    return (
        df.select(*cols)
        .where(F.size("_f") > 0)
        .select("table_name", F.explode("_f").alias("rule"), "row_key", *(["length_map"] if extra is not None else []))
    )


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """NULLs in the required and key columns of one table."""
    spec = SPECS[table]
    tests = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    return _exploded(df, spec, tests).select(*REPORT_COLUMNS).distinct()


def check_unique(df: DataFrame, table: str) -> DataFrame:
    """Key values held by more than one stored row, with their row counts.

    Every stored row counts, so an exact repeat is a duplicate. NULL keys are
    not checked. For customers the normalised e-mail is checked as well.
    """
    spec = SPECS[table]
    keys: list[tuple[str, Column, list[str]]] = [
        ("unique:" + ",".join(spec.key), row_key(*[F.col(k) for k in spec.key]), list(spec.key))
    ]
    if table == "customers":
        keys.append(("unique:email", email_key(F.col("email")), ["email"]))
    parts = []
    for rule, value, cols in keys:
        parts.append(
            df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .groupBy(value.alias("row_key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"), "row_key", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def missing_references(db: FraudTables) -> DataFrame:
    """Every row whose single-column reference matches no row; NULL passes.

    The distinct values of each reference are looked up first, alone; however many
    rows share a value, it is shuffled a few times only. What is missing is
    written down, usually a few values, and the rows that hold it are then found
    without shuffling the others. A row appears once per broken reference;
    repeated rows are not collapsed.
    """
    references = [(spec, ref) for spec in CORE_TABLES for ref in spec.references]
    missing = []
    for spec, ref in references:
        values = getattr(db, spec.name).select(F.col(ref.column).alias("value")).where("value IS NOT NULL").distinct()
        targets = getattr(db, ref.target).select(F.col(ref.target_column).alias("value"))
        missing.append(values.join(targets, "value", "left_anti").select(F.lit(f"{spec.name}.{ref.column}").alias("reference"), "value"))
    found = stored(reduce(DataFrame.unionByName, missing), "missing-references")

    parts = []
    for spec, ref in references:
        values = found.where(F.col("reference") == f"{spec.name}.{ref.column}").select(F.col("value").alias(ref.column))
        parts.append(
            with_keys(getattr(db, spec.name).select(*dict.fromkeys([*spec.key, ref.column])), values, ref.column)
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(f"fk:{ref.column}").alias("rule"),
                key_text(spec).alias("row_key"),
                F.col(ref.column).alias("missing_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(db: FraudTables) -> DataFrame:
    """Rows whose single-column reference matches no row, each reported once."""
    return missing_references(db).distinct()


def unowned_device_use(tx: DataFrame, links: DataFrame) -> DataFrame:
    """Transactions on a device not registered to their customer (not de-duplicated).

    Both ids must be present for the rule to apply; the account is not
    checked.
    """
    pair = ["customer_id", "device_id"]
    used = tx.where(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull())
    unowned = stored(used.select(*pair).distinct().join(links.select(*pair), pair, "left_anti"), "unowned-devices")
    return (
        with_keys(used.select("transaction_id", *pair), unowned, *pair)
        .select(
            F.lit("transactions").alias("table_name"),
            F.lit("fk:customer_id,device_id").alias("rule"),
            F.col("transaction_id").alias("row_key"),
            "customer_id",
            "device_id",
        )
    )


def check_device_ownership(tx: DataFrame, links: DataFrame) -> DataFrame:
    """Transactions on a device not registered to their customer, each once."""
    return unowned_device_use(tx, links).distinct()


def check_domains(df: DataFrame, table: str) -> DataFrame:
    """Text values longer than the declared length, in characters.

    Columns read with their declared types cannot break a type rule, so only
    lengths are checked. NULL passes.
    """
    spec = SPECS[table]
    if not spec.lengths:
        return df.sparkSession.createDataFrame(
            [], "table_name STRING, rule STRING, row_key STRING, length INT"
        )
    tests = [(f"length:{c}", F.length(F.col(c)) > F.lit(n)) for c, n in spec.lengths.items()]
    lengths = F.create_map(
        *[x for c in spec.lengths for x in (F.lit(f"length:{c}"), F.length(F.col(c)))]
    ).alias("length_map")
    return (
        _exploded(df, spec, tests, lengths)
        .select(*REPORT_COLUMNS, F.col("length_map")[F.col("rule")].cast("int").alias("length"))
        .distinct()
    )


def row_rules(df: DataFrame, table: str) -> DataFrame:
    """The NULL and length rules of one table in a single scan, no shuffle.

    Each failing ``(row, rule)`` is one output row; repeats are not removed.
    """
    spec = SPECS[table]
    tests = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    tests += [(f"length:{c}", F.length(F.col(c)) > F.lit(n)) for c, n in spec.lengths.items()]
    return _exploded(df, spec, tests)


def _violations(db: FraudTables) -> DataFrame:
    """Every ``(table_name, rule, row_key)`` violation, repeats included.

    Row-local rules cost one scan per table; each key and reference costs
    one aggregation or anti join. The callers remove repeats once, at the end.
    """
    parts = []
    for spec in CORE_TABLES:
        df = getattr(db, spec.name)
        parts.append(row_rules(df, spec.name))
        parts.append(check_unique(df, spec.name).select(*REPORT_COLUMNS))
    parts.append(missing_references(db).select(*REPORT_COLUMNS))
    parts.append(unowned_device_use(db.transactions, db.customer_devices).select(*REPORT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def violation_report(db: FraudTables) -> DataFrame:
    """All five checks reduced to distinct ``(table_name, rule, row_key)``.

    The report depends only on the rows, not on their order or partitioning.
    """
    return _violations(db).distinct()


def quarantine(db: FraudTables) -> tuple[FraudTables, DataFrame]:
    """The clean tables and the quarantine of distinct rows, see :func:`quarantine_report`."""
    report = stored(quarantine_report(db), "quarantine")
    return without_quarantined(db, report), report


def quarantine_report(db: FraudTables) -> DataFrame:
    """The rows that break a rule, each with the rules it breaks.

    ``db`` must already hold each exact row once: exact repeats are no
    violation. A key is a violation when it is held by two *different* rows.
    Rules are checked once on the input, so a row whose referenced row is
    quarantined still loads. Returns
    ``(table_name, row_key, rules)``, rules sorted and distinct.
    """
    violations = _violations(db)

    # A duplicate e-mail is reported by its normalised value; map it back to
    # the rows that hold it, so the quarantine is keyed by each row's own key.
    cust = db.customers
    dup_email = (
        cust.where(F.col("email").isNotNull())
        .groupBy(email_key(F.col("email")).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_k")
    )
    email_rows = (
        cust.where(F.col("email").isNotNull())
        .join(dup_email, email_key(F.col("email")) == F.col("_k"), "left_semi")
        .select(
            F.lit("customers").alias("table_name"),
            F.lit("unique:email").alias("rule"),
            key_text(SPECS["customers"]).alias("row_key"),
        )
    )
    violations = violations.where(F.col("rule") != "unique:email").unionByName(email_rows)

    return violations.groupBy("table_name", "row_key").agg(
        F.array_sort(F.collect_set("rule")).alias("rules")
    )


def without_quarantined(db: FraudTables, report: DataFrame) -> FraudTables:
    """The rows of ``db`` whose own key is not in the quarantine ``report``."""
    clean = {}
    for spec in CORE_TABLES:
        bad = report.where(F.col("table_name") == spec.name).select("row_key")
        df = getattr(db, spec.name)
        clean[spec.name] = (
            without_keys(df.withColumn("row_key", key_text(spec)), bad, "row_key").drop("row_key")
        )
    return db.with_tables(**clean)
