"""Typing rows that arrive as text, and finding the values that don't fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.schema import TableSpec

_DATE = r"^\s*\d{4,6}-\d{2}-\d{2}\s*$"
_TIMESTAMP = r"^\s*\d{4,6}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\s*$"


def typed(text: Column, kind: T.DataType) -> Column:
    """The value that a text stands for, or NULL if it doesn't fit the type.

    Nothing is lost on the way: a number with more decimals than the type keeps, a
    date with a time behind it, and a time with a zone or finer than a
    microsecond don't fit, although a cast would take them.
    """
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(value == text.try_cast(T.DecimalType(38, 18)), value)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(_DATE), value)
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.when(text.rlike(_TIMESTAMP), value)
    return value


def _fits(column: T.StructField) -> Column:
    text = F.col(column.name)
    return text.isNull() | typed(text, column.dataType).isNotNull()


def split_by_type(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Rows of text as typed rows, and those with a value that doesn't fit, still as text.

    NULL fits every type. Every row is in exactly one of the two.
    """
    columns = spec.schema.fields
    fits = F.forall(F.array(*map(_fits, columns)), lambda x: x)
    good = rows.where(fits).select(*[typed(F.col(c.name), c.dataType).alias(c.name) for c in columns])
    return good, rows.where(~fits).select(*spec.columns)


def type_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Each value of text rows that doesn't fit its column's type: ``(table_name, rule, row_key, value)``.

    The rule is ``type:`` and the column; the row's first column is its key.
    """
    wrong = [
        F.when(~_fits(c), F.struct(F.lit(f"type:{c.name}").alias("rule"), F.col(c.name).alias("value"))) for c in spec.schema.fields
    ]
    found = rows.select(F.col(spec.columns[0]).alias("row_key"), F.inline(F.array_compact(F.array(*wrong))))
    return found.select(F.lit(spec.name).alias("table_name"), "rule", "row_key", "value")
