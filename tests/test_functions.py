"""Column functions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.columns import alert_description, severity_tier, week_of_year

# Years whose 1 January falls on each weekday, leap and common ones, and a
# century year that is not a leap year.
YEARS = [1900, 2000, 2021, 2022, 2023, 2024, 2025, 2026, 2027, 2028]


def brute_week(day: dt.date, first_weekday: int) -> int:
    """1 plus the number of week starts after 1 January up to ``day``."""
    d, starts = dt.date(day.year, 1, 2), 0
    while d <= day:
        starts += d.weekday() == first_weekday
        d += dt.timedelta(days=1)
    return 1 + starts


@pytest.mark.parametrize("first_day, first_weekday", [("sunday", 6), ("monday", 0)])
def test_week_of_year_counts_week_starts(spark, first_day, first_weekday):
    days = [
        dt.date(y, 1, 1) + dt.timedelta(days=i)
        for y in YEARS
        for i in range((dt.date(y + 1, 1, 1) - dt.date(y, 1, 1)).days)
    ]
    df = spark.createDataFrame([(d, dt.datetime.combine(d, dt.time(23, 59, 59))) for d in days], "d DATE, ts TIMESTAMP_NTZ")
    got = {r.d: r.w for r in df.select("d", week_of_year(F.col("ts"), first_day).alias("w")).collect()}
    assert got == {d: brute_week(d, first_weekday) for d in days}


def brute_tier(amount: Decimal) -> str:
    if amount > Decimal("8000"):
        return "Critical"
    if amount > Decimal("6000"):
        return "High"
    return "Moderate"


def test_tier_and_description_match_python(spark):
    edges = [Decimal(v) for v in ("4000", "6000", "8000")]
    amounts = {e + Decimal(c) / 100 for e in edges for c in (-1, 0, 1)}
    amounts |= {Decimal("-12.50"), Decimal("0.00"), Decimal("0.05"), Decimal("9999999999.99"), Decimal("123.40")}
    df = spark.createDataFrame([(a,) for a in sorted(amounts)], "amount DECIMAL(12,2)")
    rows = df.select("amount", severity_tier(F.col("amount")).alias("t"), alert_description(F.col("amount")).alias("d"))
    for r in rows.collect():
        assert r.t == brute_tier(r.amount)
        assert r.d == f"Transaction of ${r.amount:.2f} flagged for review"
