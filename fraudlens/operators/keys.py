"""Joining a large table with a few of its keys, without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half a million words of 64 bits at most, so that what each task receives stays small.
_BITS = 1 << 25


def split_by_keys(rows: DataFrame, keys: DataFrame, *on: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``keys``, and the rest, whose key surely isn't.

    Each key sets the bit that its hash points to, and a row whose bit isn't set
    has none of the keys. Only the first part then needs a join. It holds every
    match and, by chance, some other rows: few while there are far fewer keys than
    bits. ``keys`` is read several times, so it should be cheap to read.
    """
    at = F.pmod(F.xxhash64(*on), F.lit(_BITS))
    place, bit = F.shiftright(at, 6), F.expr(f"cast(pmod(xxhash64({', '.join(f'`{c}`' for c in on)}), 64) as int)")
    words = keys.select(place.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.withColumns({"_word": place, "_bit": bit}).join(F.broadcast(words), "_word", "left")
    may = F.expr("coalesce(getbit(_bits, _bit), 0) = 1")
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """The rows whose key isn't among ``keys``; only those that may match are shuffled."""
    may, rest = split_by_keys(rows, keys, *on)
    return rest.unionByName(may.join(keys.select(*on), list(on), "left_anti").select(*rows.columns))


def with_keys(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """The rows whose key is among ``keys``; only those that may match are shuffled."""
    return split_by_keys(rows, keys, *on)[0].join(keys.select(*on), list(on), "left_semi").select(*rows.columns)
