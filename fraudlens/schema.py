"""Declared schemas and integrity rules of the fraud tables.

Every job reads its inputs with these schemas, never with inferred ones, so a
landing file with a drifting type fails at read time instead of producing a
silently different result. The same specs drive the data-quality checks: the
required columns, keys, column lengths and references below are the rules
that a relational host would have enforced on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.StringType()
TEXT = T.StringType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Reference:
    """A single-column reference from ``column`` to ``target.target_column``."""

    column: str
    target: str
    target_column: str


@dataclass(frozen=True)
class TableSpec:
    """Schema and rules of one table.

    ``key`` is the primary key. ``source`` is the name of the raw landing
    table it is loaded from. ``copies_key`` names the column whose equal
    values mark exact copies of a row; it lets de-duplication shuffle on the
    key that later joins use.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    source: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def raw_name(self) -> str:
        return self.source or self.name


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CUSTOMERS = TableSpec(
    name="customers",
    schema=_struct(
        ("customer_id", ID),
        ("name", TEXT),
        ("email", TEXT),
        ("join_date", T.DateType()),
        ("risk_score", T.IntegerType()),
    ),
    key=("customer_id",),
    required=("customer_id", "name", "email", "join_date"),
    lengths={"name": 100, "email": 100},
    defaults={"risk_score": 50},
)

ACCOUNTS = TableSpec(
    name="accounts",
    schema=_struct(
        ("account_id", ID),
        ("customer_id", ID),
        ("account_type", TEXT),
        ("balance", MONEY),
    ),
    key=("account_id",),
    required=("account_id", "account_type"),
    lengths={"account_type": 20},
    references=(Reference("customer_id", "customers", "customer_id"),),
    defaults={"balance": "0.00"},
)

DEVICES = TableSpec(
    name="devices",
    schema=_struct(("device_id", ID), ("device_type", TEXT), ("ip_address", TEXT)),
    key=("device_id",),
    required=("device_id",),
    lengths={"device_type": 50, "ip_address": 45},
)

CUSTOMER_DEVICES = TableSpec(
    name="customer_devices",
    schema=_struct(("customer_id", ID), ("device_id", ID)),
    key=("customer_id", "device_id"),
    required=("customer_id", "device_id"),
    references=(
        Reference("customer_id", "customers", "customer_id"),
        Reference("device_id", "devices", "device_id"),
    ),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    source="account_transactions",
    schema=_struct(
        ("transaction_id", ID),
        ("account_id", ID),
        ("customer_id", ID),
        ("device_id", ID),
        ("amount", MONEY),
        ("merchant", TEXT),
        ("location", TEXT),
        ("timestamp", TS),
        ("is_flagged", T.BooleanType()),
        ("reason", TEXT),
    ),
    key=("transaction_id",),
    required=("transaction_id", "amount", "timestamp"),
    lengths={"merchant": 100, "location": 100, "reason": 255},
    references=(
        Reference("account_id", "accounts", "account_id"),
        Reference("customer_id", "customers", "customer_id"),
        Reference("device_id", "devices", "device_id"),
    ),
    defaults={"is_flagged": False},
)

FRAUD_ALERTS = TableSpec(
    name="fraud_alerts",
    schema=_struct(
        ("alert_id", ID),
        ("transaction_id", ID),
        ("severity", TEXT),
        ("description", TEXT),
        ("created_at", TS),
    ),
    key=("alert_id",),
    required=("alert_id",),
    lengths={"severity": 20, "description": 255},
    references=(Reference("transaction_id", "transactions", "transaction_id"),),
    # created_at defaults to the run time, which only the caller knows.
)

CUSTOMER_SIGNUPS = TableSpec(
    name="customer_signups",
    schema=_struct(
        ("signup_id", T.LongType()),
        ("customer_id", ID),
        ("name", TEXT),
        ("email", TEXT),
        ("join_date", T.DateType()),
        ("signed_up_at", TS),
    ),
    key=("signup_id",),
)

IDENTITY_LOOKUP = TableSpec(
    name="identity_lookup",
    schema=_struct(("row_num", T.IntegerType()), ("name", TEXT), ("email", TEXT)),
    key=("row_num",),
)

TRANSACTION_ARRIVALS = TableSpec(
    name="transaction_arrivals",
    schema=_struct(("delivery_id", T.LongType()), ("transaction_id", ID), ("received_at", TS)),
    key=("delivery_id",),
)

# The six tables of the fraud database, in load order (referenced tables first).
CORE_TABLES: tuple[TableSpec, ...] = (
    CUSTOMERS,
    ACCOUNTS,
    DEVICES,
    CUSTOMER_DEVICES,
    TRANSACTIONS,
    FRAUD_ALERTS,
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in CORE_TABLES + (CUSTOMER_SIGNUPS, IDENTITY_LOOKUP, TRANSACTION_ARRIVALS)
}

# Graph elements: node frames keep their own columns, edges are (src, dst).
EDGE_SCHEMA = _struct(("src", ID), ("dst", ID))
