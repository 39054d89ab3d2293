"""Helpers shared by the text and vector jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.shared import shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: what follows neither repeats the work before it nor
    loses anything with an executor, and every later job sees the same rows.
    """
    path = shared_root(df.sparkSession, "llm", name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words, parted by blanks, tabs and line breaks (NULL text: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
