"""Steps of a job written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir``.

    The setting names the cluster's shared folder; it must be set.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    return "/".join([base.rstrip("/"), "fraudlens", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, *name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: what follows neither repeats the work before it nor
    loses anything with an executor, and every later job sees the same rows.
    """
    path = shared_root(df.sparkSession, *name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Tables of an iteration in the shared folder; only the newest of each name is kept.

    A table is deleted once its successor is written, so a long iteration takes
    no more room than a short one. Whatever still reads the older table must
    therefore have run by then.
    """

    def __init__(self, spark: SparkSession, *name: str):
        self._spark = spark
        self._root = shared_root(spark, *name)
        self._written: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        old = self._written.get(name)
        self._written[name] = path
        if old:
            folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self._spark.read.schema(df.schema).parquet(path)
