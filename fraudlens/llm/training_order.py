"""Token sequences in training order, as binary shards with records of equal length.

Documents are encoded and laid end to end, and cut into sequences of equal
length. A keyed permutation gives every sequence its slot in the training order,
so neither sorting nor a list of all sequences is needed. Slots are split into
ranges, each written by one task as one file. A record is ``length`` token ids of
two bytes, little-endian, and a line feed; the record of any slot is found by
arithmetic, so a reader can start or resume anywhere and read on in sequence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fraudlens.llm.common import read_table, shared_root, stored
from fraudlens.llm.permutation import permuted

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = 50256  # free in the vocabulary; follows every document and fills the last sequence of a partition
LENGTH = 2048
SHARD_ROWS = 4096
# Splits texts before byte pairs are merged, as the vocabulary was made for; written so that no match is tried twice.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Merge ranks of a vocabulary file; by default one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_encoder(ranks: dict[bytes, int]) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids, as two-byte numbers."""
    import tiktoken

    vocabulary = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(vocabulary.encode_ordinary(text), "<u2").tobytes() if text else b""


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """Documents as sequences of ``length`` tokens, stored.

    ``place`` numbers the sequences in each input partition, ``doc_ids`` lists the
    documents in them, ``n_tokens`` leaves out the fill at the end and ``tokens``
    are the ids. NULL and empty texts have an end mark only.
    """
    stride, end = 2 * length, np.array([END_OF_TEXT], "<u2").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, rest, held = token_encoder(ranks), b"", []
        for b in batches:
            for doc_id, text in zip(b["doc_id"].astype("Int64"), b["text"]):
                rest += encode(text) + end
                held.append(None if pd.isna(doc_id) else int(doc_id))
                if len(rest) >= stride:
                    cut = [rest[i : i + stride] for i in range(0, len(rest) - stride + 1, stride)]
                    rest = rest[len(cut) * stride :]
                    yield pd.DataFrame({"doc_ids": [held] + [held[-1:]] * (len(cut) - 1), "n_tokens": length, "tokens": cut})
                    held = held[-1:] if rest else []
        if rest:
            yield pd.DataFrame({"doc_ids": [held], "n_tokens": [len(rest) // 2], "tokens": [rest + end * (length - len(rest) // 2)]})

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, "doc_ids array<long>, n_tokens int, tokens binary")
    return stored(packed.withColumn("place", F.monotonically_increasing_id()), "sequences", compression="zstd")


@F.pandas_udf(BinaryType())
def _packed(tokens: pd.Series) -> pd.Series:
    """Ids repeat so much that packing them halves what is sent between machines."""
    return tokens.map(zstandard.ZstdCompressor(3).compress)


@F.pandas_udf(BinaryType())
def _unpacked(tokens: pd.Series) -> pd.Series:
    return tokens.map(zstandard.ZstdDecompressor().decompress)


def with_slots(sequences: DataFrame, seed: int) -> DataFrame:
    """Add ``slot``, each sequence's place in the training order of all of them."""
    partition = F.shiftright("place", 33)
    counts = sorted(tuple(r) for r in sequences.groupBy(partition).count().collect())  # one row for each input partition
    first, total = {}, 0
    for p, n in counts:
        first[p], total = total, total + n

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        before = np.array([first[p] for p in (at >> 33).tolist()], np.int64)
        return pd.Series(permuted(before + (at & ((1 << 33) - 1)), total, seed))

    return sequences.withColumn("slot", slot("place"))


def write_training_order(docs: DataFrame, path: str, ranks: dict[bytes, int], length: int = LENGTH, shard_rows: int = SHARD_ROWS, seed: int = 1) -> DataFrame:
    """Write shards of ``shard_rows`` sequences under ``path``, and return what is where.

    One row for each sequence: ``slot``, ``shard`` (the number in the file's
    name), ``offset`` in bytes, ``n_tokens``, ``crc32`` of the ids and ``doc_ids``.
    Without documents no file is written. A task that is run again writes the
    same file.
    """
    placed = with_slots(token_sequences(docs, ranks, length), seed)
    shard = F.floor(F.col("slot") / shard_rows).cast("int")
    shards = -(-(placed.count()) // shard_rows)
    if shards:
        ranges = placed.select("slot", _packed("tokens").alias("tokens")).repartitionById(shards, shard).sortWithinPartitions("slot")
        ranges.select(_unpacked("tokens").cast("string").alias("value")).write.option("lineSep", "\n").text(path)
    offset = (F.col("slot") % shard_rows) * (2 * length + 1)
    return placed.select("slot", shard.alias("shard"), offset.alias("offset"), "n_tokens", F.crc32("tokens").alias("crc32"), "doc_ids")


def read_training_order(spark: SparkSession, path: str, start: int = 0, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``slot`` and ``tokens`` from slot ``start`` on; shards before it are not opened."""
    stride = 2 * length + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for shard, content in zip(b["shard"], b["content"]):
                rows = np.frombuffer(content, np.uint8).reshape(-1, stride)[:, :-1]
                slots = shard * shard_rows + np.arange(len(rows))
                keep = slots >= start
                yield pd.DataFrame({"slot": slots[keep], "tokens": [r.view("<u2").tolist() for r in np.ascontiguousarray(rows[keep])]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return files.select(shard.alias("shard"), "content").where(F.col("shard") >= start // shard_rows).mapInPandas(cut, "slot long, tokens array<int>")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and write them in training order to the shared folder."""
    return write_training_order(read_table(spark, folder, "documents"), shared_root(spark, "llm", "shards"), read_ranks())
