"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, DetectionRules

_TWO_POW_52 = float(2**52)


def above(amount: Column, limit) -> Column:
    """Strict decimal comparison ``amount > limit``."""
    return amount > F.lit(limit).cast("decimal(12,2)")


def severity_tier(amount: Column, rules: DetectionRules = DEFAULT_RULES) -> Column:
    """'Critical' above ``critical``, 'High' above ``high``, else 'Moderate'."""
    return (
        F.when(above(amount, rules.critical), F.lit("Critical"))
        .when(above(amount, rules.high), F.lit("High"))
        .otherwise(F.lit("Moderate"))
    )


def alert_description(amount: Column) -> Column:
    """'Transaction of $<amount> flagged for review'.

    A decimal(12,2) prints with exactly two decimals and no grouping. The
    text is built with ``concat_ws`` so that a NULL amount yields an empty
    number, as a SQL ``CONCAT`` does, instead of a NULL description.
    """
    return F.concat_ws(
        "", F.lit("Transaction of $"), amount.cast("string"), F.lit(" flagged for review")
    )


def week_of_year(ts: Column, first_day: str = "sunday") -> Column:
    """Calendar week number, 1 to 54, with week 1 holding 1 January.

    A new week starts on ``first_day`` ('sunday' or 'monday'); these are not
    ISO weeks. ``d`` is the weekday of 1 January counted from 0 for the first
    day of the week, and week = floor((day_of_year + d - 1) / 7) + 1.
    """
    first = {"sunday": 1, "monday": 2}[first_day.lower()]
    jan1 = F.trunc(ts, "year")
    d = F.pmod(F.dayofweek(jan1) - F.lit(first), F.lit(7))
    return (F.floor((F.dayofyear(ts) + d - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")


def micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone, whatever the session's zone."""
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (day * 86_400 + seconds) * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def email_key(email: Column) -> Column:
    """Normalised e-mail: lower case with trailing blanks removed."""
    return F.lower(F.rtrim(email))


def hash_hex(seed, purpose: str, *keys: Column) -> Column:
    """Upper-case md5 hex of ``"<seed>:<purpose>:<key>..."``."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    return F.upper(F.md5(F.concat_ws(":", *parts)))


def seeded_uniform(seed, purpose: str, *keys: Column) -> Column:
    """A repeatable uniform value in [0, 1) for one row and one purpose.

    ``u = int(first 13 hex digits of md5("<seed>:<purpose>:<key>")) / 2^52``,
    exact in a double and fine enough to reach every row of a very large pool.
    It depends only on the row's key, so it is the same at any partitioning
    and on every retry of a task, unlike ``rand(seed)``.
    """
    hx = F.substring(F.lower(hash_hex(seed, purpose, *keys)), 1, 13)
    return F.conv(hx, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_52)


def stable_uuid(seed, purpose: str, *keys: Column) -> Column:
    """A UUID-shaped upper-case id derived from the key, stable across retries."""
    h = hash_hex(seed, purpose, *keys)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def row_key(*cols: Column) -> Column:
    """A row's key as text: parts joined by '|', NULL parts as empty text."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def pick(options: list[str], u: Column) -> Column:
    """One of ``options`` chosen by a uniform value ``u`` in [0, 1)."""
    idx = F.floor(u * F.lit(len(options))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)
