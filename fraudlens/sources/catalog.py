"""The fraud tables in a namespace of their own in Spark's catalog.

Every new version of a table is written to a fresh folder first; then one
``ALTER TABLE ... SET LOCATION`` points the table, or one month of it, there. So
a reader sees the old rows or the new ones, never a missing or half-written
table, a job may read the table it replaces, and a run that stops midway can
simply run again. Folders of earlier versions stay until somebody removes them.

``transactions`` is partitioned by the month of the event time, in the column
``event_month``, so that a change confined to some months rewrites only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.schema import SPECS

DEFAULT_NAMESPACE = "fraud"
MONTH = "event_month"
# Tables kept in monthly partitions, with the event time that decides the month.
MONTHLY_TABLES = {"transactions": "timestamp"}
_OWNER = "fraudlens.table"
# Ids are most of each row; this halves them, where Parquet's default leaves them as long as they are.
_COMPRESSION = "zstd"


def month_of(ts: Column) -> Column:
    """The partition of an event time: ``YYYY-MM``, or ``none`` for NULL."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


def with_month(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a monthly table with the month they belong to; rows of other tables as they are.

    Rows that have their month are written by the tasks they lie in. Rows that
    don't are dealt to tasks by month first, which shuffles them.
    """
    return rows.withColumn(MONTH, month_of(F.col(MONTHLY_TABLES[table]))) if table in MONTHLY_TABLES else rows


def by_month(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a monthly table with their month, dealt to tasks by it: whole months, or parts of a very large one."""
    return with_month(table, rows).hint("rebalance", F.col(MONTH))


class Namespace:
    """Tables of one namespace, which is created if it is missing.

    Only tables made through this class are ever replaced. A table or view of
    somebody else under one of the names is an error and stays as it is.
    """

    def __init__(self, spark: SparkSession, name: str = DEFAULT_NAMESPACE):
        self.spark = spark
        self.name = name
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")
        self._folder = spark.catalog.getDatabase(name).locationUri.rstrip("/")

    def full_name(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def columns(self, table: str) -> list[str]:
        """The columns of a table but for the month it is partitioned by."""
        return [c for c in self.spark.table(self.full_name(table)).columns if c != MONTH]

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some months of it; only their files are read."""
        rows = self.spark.table(self.full_name(table))
        if months is not None:
            rows = rows.where(F.col(MONTH).isin(months))
        return rows.select(*self.columns(table))

    def create(self, table: str, schema: T.StructType | None = None) -> None:
        """Create a table, empty, unless it exists."""
        if self.exists(table):
            self._check_owner(table)
            return
        schema = schema or SPECS[table].schema
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != MONTH]
        monthly = table in MONTHLY_TABLES
        if monthly:
            columns.append(f"`{MONTH}` string")
        self.spark.sql(
            f"CREATE TABLE {self.full_name(table)} ({', '.join(columns)}) USING parquet"
            + (f" PARTITIONED BY (`{MONTH}`)" if monthly else "")
            + f" OPTIONS ('compression' = '{_COMPRESSION}') LOCATION '{self._fresh_folder(table)}' TBLPROPERTIES ('{_OWNER}' = '{table}')"
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of a table, which may be read to compute them."""
        self.create(table, rows.schema)
        folder = self._write(table, rows)
        if table in MONTHLY_TABLES:
            months = self._point_months(table, folder)
            for gone in self._months(table) - months:
                self.spark.sql(f"ALTER TABLE {self.full_name(table)} DROP PARTITION (`{MONTH}` = '{gone}')")
        # A monthly table's own folder is where months that come later are added.
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} SET LOCATION '{folder}'")

    def replace_months(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the months they lie in; other months stay."""
        self._check_owner(table)
        self._point_months(table, self._write(table, rows))

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table."""
        self._check_owner(table)
        self._laid_out(table, rows).write.insertInto(self.full_name(table))
        # Rows of a stream belong to a session of their own; this one must look again.
        self.spark.catalog.refreshTable(self.full_name(table))

    def _check_owner(self, table: str) -> None:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}")
        if properties.where(F.col("key") == _OWNER).isEmpty():
            raise RuntimeError(f"{self.name}.{table} is somebody else's table or view, which is not replaced")

    def _fresh_folder(self, table: str) -> str:
        return f"{self._folder}/{table}-{uuid.uuid4().hex}"

    def _laid_out(self, table: str, rows: DataFrame) -> DataFrame:
        columns = self.columns(table)
        if table not in MONTHLY_TABLES:
            return rows.select(*columns)
        return (rows if MONTH in rows.columns else by_month(table, rows)).select(*columns, MONTH)

    def _write(self, table: str, rows: DataFrame) -> str:
        folder = self._fresh_folder(table)
        writer = self._laid_out(table, rows).write
        if table in MONTHLY_TABLES:
            writer = writer.partitionBy(MONTH)
        writer.parquet(folder, compression=_COMPRESSION)
        return folder

    def _months(self, table: str) -> set[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}").collect()
        return {p[0].split("=", 1)[1] for p in partitions}

    def _point_months(self, table: str, folder: str) -> set[str]:
        """Point each month found in ``folder`` there; one per calendar month, so few."""
        schema = self.spark.table(self.full_name(table)).schema
        months = {r[0] for r in self.spark.read.schema(schema).parquet(folder).select(MONTH).distinct().collect()}
        known = self._months(table)
        for month in sorted(months):
            partition, place = f"PARTITION (`{MONTH}` = '{month}')", f"'{folder}/{MONTH}={month}'"
            change = f"{partition} SET LOCATION {place}" if month in known else f"ADD {partition} LOCATION {place}"
            self.spark.sql(f"ALTER TABLE {self.full_name(table)} {change}")
        return months
