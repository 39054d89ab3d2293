"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, secrets are
masked, the sources are mixed to their target weights, and the result is encoded.
Each stage is written as Parquet and read again by the next, so a lost executor
or a failed stage repeats no finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored
from fraudlens.llm.mixing import mixed_documents
from fraudlens.llm.pieces import encoded_documents
from fraudlens.llm.secret_scan import mask_secrets
from fraudlens.llm.simhash import keep_one_of_each_group
from fraudlens.llm.toxicity import fit_toxicity, is_held_out


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below a half for toxicity."""
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return docs.where(fit_toxicity(docs, labels).score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts, and count the characters again."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's target asks."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_credentials),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
