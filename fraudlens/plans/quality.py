"""Data-quality jobs over the six tables of a landing folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import quality as q
from fraudlens.schema import CORE_TABLES
from fraudlens.sources.raw import open_tables


def _all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    db = open_tables(spark, folder).exact_distinct()
    return _all([q.check_not_null(getattr(db, s.name), s.name) for s in CORE_TABLES])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys over the rows as stored: an exact repeat counts."""
    db = open_tables(spark, folder)
    return _all([q.check_unique(getattr(db, s.name), s.name) for s in CORE_TABLES])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_foreign_keys(open_tables(spark, folder))


def check_device_ownership(spark: SparkSession, folder: str) -> DataFrame:
    db = open_tables(spark, folder)
    return q.check_device_ownership(db.transactions, db.customer_devices)


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    db = open_tables(spark, folder).exact_distinct()
    return _all([q.check_domains(getattr(db, s.name), s.name) for s in CORE_TABLES])


def validate_fraud_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the six tables as distinct ``(table_name, rule, row_key)``.

    Uniqueness is checked on the rows as stored and the other rules on the
    distinct rows; the report is the same either way for those rules.
    """
    return q.violation_report(open_tables(spark, folder))


# -- the same results stated as DuckDB SQL over the raw tables ---------------

# (table name, raw table, key expression) of the six tables.
_TABLES = [
    ("customers", "customers", "coalesce(customer_id, '')"),
    ("accounts", "accounts", "coalesce(account_id, '')"),
    ("devices", "devices", "coalesce(device_id, '')"),
    ("customer_devices", "customer_devices", "coalesce(customer_id, '') || '|' || coalesce(device_id, '')"),
    ("transactions", "account_transactions", "coalesce(transaction_id, '')"),
    ("fraud_alerts", "fraud_alerts", "coalesce(alert_id, '')"),
]
_KEY = {t: k for t, _, k in _TABLES}
_RAW = {t: r for t, r, _ in _TABLES}

# Required columns, declared lengths and references, per table.
_REQUIRED = {
    "customers": ["customer_id", "name", "email", "join_date"],
    "accounts": ["account_id", "account_type"],
    "devices": ["device_id"],
    "customer_devices": ["customer_id", "device_id"],
    "transactions": ["transaction_id", "amount", "timestamp"],
    "fraud_alerts": ["alert_id"],
}
_LENGTHS = {
    "customers": [("name", 100), ("email", 100)],
    "accounts": [("account_type", 20)],
    "devices": [("device_type", 50), ("ip_address", 45)],
    "transactions": [("merchant", 100), ("location", 100), ("reason", 255)],
    "fraud_alerts": [("severity", 20), ("description", 255)],
}
_REFERENCES = [
    ("accounts", "customer_id", "customers", "customer_id"),
    ("customer_devices", "customer_id", "customers", "customer_id"),
    ("customer_devices", "device_id", "devices", "device_id"),
    ("transactions", "account_id", "accounts", "account_id"),
    ("transactions", "customer_id", "customers", "customer_id"),
    ("transactions", "device_id", "devices", "device_id"),
    ("fraud_alerts", "transaction_id", "transactions", "transaction_id"),
]


def _not_null_sql(table_of) -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, {_KEY[t]} AS row_key "
        f'FROM {table_of(t)} WHERE "{c}" IS NULL'
        for t, cols in _REQUIRED.items()
        for c in cols
    ]


def _length_sql(table_of) -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, 'length:{c}' AS rule, {_KEY[t]} AS row_key, "
        f"CAST(length({c}) AS INTEGER) AS length FROM {table_of(t)} WHERE length({c}) > {n}"
        for t, cols in _LENGTHS.items()
        for c, n in cols
    ]


def _fk_sql(table_of) -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, 'fk:{c}' AS rule, {_KEY[t]} AS row_key, {c} AS missing_value "
        f"FROM {table_of(t)} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {tc} FROM {table_of(target)} WHERE {tc} IS NOT NULL)"
        for t, c, target, tc in _REFERENCES
    ]


def _ownership_sql(table_of) -> str:
    return (
        "SELECT 'transactions' AS table_name, 'fk:customer_id,device_id' AS rule, "
        "transaction_id AS row_key, customer_id, device_id "
        f"FROM {table_of('transactions')} t WHERE customer_id IS NOT NULL AND device_id IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {table_of('customer_devices')} cd "
        "WHERE cd.customer_id = t.customer_id AND cd.device_id = t.device_id)"
    )


def _unique_sql(table_of) -> list[str]:
    keys = [
        ("customers", "customer_id", "customer_id", "customer_id IS NOT NULL"),
        ("customers", "email", "lower(rtrim(email))", "email IS NOT NULL"),
        ("accounts", "account_id", "account_id", "account_id IS NOT NULL"),
        ("devices", "device_id", "device_id", "device_id IS NOT NULL"),
        (
            "customer_devices",
            "customer_id,device_id",
            "customer_id || '|' || device_id",
            "customer_id IS NOT NULL AND device_id IS NOT NULL",
        ),
        ("transactions", "transaction_id", "transaction_id", "transaction_id IS NOT NULL"),
        ("fraud_alerts", "alert_id", "alert_id", "alert_id IS NOT NULL"),
    ]
    return [
        f"SELECT '{t}' AS table_name, 'unique:{rule}' AS rule, {expr} AS row_key, "
        f"count(*) AS occurrences FROM {table_of(t)} WHERE {cond} GROUP BY {expr} HAVING count(*) > 1"
        for t, rule, expr, cond in keys
    ]


def _distinct_of(t: str) -> str:
    return f"(SELECT DISTINCT * FROM {_RAW[t]})"


def _stored_of(t: str) -> str:
    return _RAW[t]


CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_not_null_sql(_distinct_of)) + ")"

CHECK_UNIQUE_SQL = " UNION ALL ".join(_unique_sql(_stored_of))

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_fk_sql(_distinct_of)) + ")"

CHECK_DEVICE_OWNERSHIP_SQL = "SELECT DISTINCT * FROM (" + _ownership_sql(_distinct_of) + ")"

CHECK_DOMAINS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_length_sql(_distinct_of)) + ")"

VALIDATE_FRAUD_TABLES_SQL = (
    "SELECT DISTINCT table_name, rule, row_key FROM ("
    + " UNION ALL ".join(
        [f"SELECT table_name, rule, row_key FROM ({q})" for q in _not_null_sql(_distinct_of)]
        + [f"SELECT table_name, rule, row_key FROM ({q})" for q in _unique_sql(_stored_of)]
        + [f"SELECT table_name, rule, row_key FROM ({q})" for q in _fk_sql(_distinct_of)]
        + [f"SELECT table_name, rule, row_key FROM ({_ownership_sql(_distinct_of)})"]
        + [f"SELECT table_name, rule, row_key FROM ({q})" for q in _length_sql(_distinct_of)]
    )
    + ")"
)

# The quarantine over distinct rows: a key is a violation when two different
# rows hold it; a shared e-mail quarantines every row that holds it.
STRICT_LOAD_WITH_QUARANTINE_SQL = (
    "SELECT table_name, row_key, list_sort(list(DISTINCT rule)) AS rules FROM ("
    + " UNION ALL ".join(
        [f"SELECT table_name, rule, row_key FROM ({q})" for q in _not_null_sql(_distinct_of)]
        + [
            f"SELECT table_name, rule, row_key FROM ({q})"
            for q in _unique_sql(_distinct_of)
            if "'unique:email'" not in q
        ]
        + [
            "SELECT 'customers' AS table_name, 'unique:email' AS rule, coalesce(customer_id, '') AS row_key "
            "FROM (SELECT DISTINCT * FROM customers) WHERE email IS NOT NULL AND lower(rtrim(email)) IN "
            "(SELECT lower(rtrim(email)) FROM (SELECT DISTINCT * FROM customers) WHERE email IS NOT NULL "
            "GROUP BY 1 HAVING count(*) > 1)"
        ]
        + [f"SELECT table_name, rule, row_key FROM ({q})" for q in _fk_sql(_distinct_of)]
        + [f"SELECT table_name, rule, row_key FROM ({_ownership_sql(_distinct_of)})"]
        + [f"SELECT table_name, rule, row_key FROM ({q})" for q in _length_sql(_distinct_of)]
    )
    + ") GROUP BY table_name, row_key"
)
