"""What came shortly before a transaction: velocity, location changes, lateness.

All three look back over rows in time order. One customer may hold a third of
all rows, and arrival order spans the whole table, so no window runs over a
whole customer or table. Time is cut into ranges; a summary of what came before
is carried into each range, and a window then runs within the range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import micros
from fraudlens.sources.shared import stored

MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def transaction_velocity(tx: DataFrame) -> DataFrame:
    """For each transaction, what its customer did in the 24 hours before it.

    ``tx`` holds one row per transaction. Earlier means a smaller timestamp, so
    transactions at the same time don't count for each other; exactly 24 hours
    before still counts. ``new_device`` tells whether the customer has earlier
    transactions, but none on this device (NULL without a device). Without a
    customer all three results are NULL.

    Each transaction adds itself to a running balance at its own time and takes
    itself out 24 hours later, so the balance just before a transaction is the
    answer. Balances are first summed per customer and hour and carried forward;
    the running sum is then taken within one hour of one customer.
    """
    known = tx.where(F.col("customer_id").isNotNull()).withColumn("at", micros(F.col("timestamp")))
    money = F.col("amount").cast("decimal(28,2)")
    enters = known.select("customer_id", "at", F.lit(1).alias("n"), money.alias("amount"), F.lit(1).alias("made"), "transaction_id", "device_id")
    leaves = known.select(
        "customer_id", (F.col("at") + DAY).alias("at"), F.lit(-1).alias("n"), (-money).alias("amount"), F.lit(0).alias("made"),
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("device_id"),
    )
    hour = F.floor(F.col("at") / HOUR)
    changes = enters.unionByName(leaves).withColumn("hour", hour)

    sums = ("n", "amount", "made")
    by_hour = changes.groupBy("customer_id", "hour").agg(*[F.sum(c).alias(c) for c in sums])
    before_hour = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_hour.where("made > 0 OR n <> 0 OR amount <> 0").select(
        "customer_id", "hour", (F.col("hour") * HOUR - 1).alias("at"), *[F.sum(c).over(before_hour).alias(c) for c in sums],
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("device_id"),
    )
    before = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    balances = changes.unionByName(carried).select(
        "transaction_id", "customer_id", "device_id", "at", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums]
    ).where(F.col("transaction_id").isNotNull())

    # A device is new exactly where the customer's first transaction on it is.
    firsts = known.where(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    rows = balances.join(firsts, ["customer_id", "device_id", "at"], "left").select(
        "transaction_id",
        "customer_id",
        F.col("n").cast("long").alias("transactions_24h"),
        F.col("amount").cast("decimal(22,2)").alias("amount_24h"),
        F.when(F.col("device_id").isNotNull(), F.col("first").isNotNull() & (F.col("made") > 0)).alias("new_device"),
    )
    unknown = tx.where(F.col("customer_id").isNull()).select(
        "transaction_id", "customer_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]]
    )
    return rows.unionByName(unknown)


def location_mismatches(tx: DataFrame, online: str = "ONLINE") -> DataFrame:
    """Transactions whose customer was at another location at most an hour earlier.

    ``tx`` holds one row per transaction; those that match keep all their
    columns. Exactly one hour counts, and so does the same time, for both sides.
    Rows without customer or location, or at location ``online``, neither match
    nor make others match.

    Rows in order of time and location fall into runs of equal location. The row
    just before a run is the latest one elsewhere, so nothing is compared in
    pairs. Each hour of a customer is a window of its own, into which the last row
    at each location of the hour before is carried.
    """
    at = micros(F.col("timestamp"))
    others = [c for c in tx.columns if c not in ("customer_id", "location")]
    placed = tx.where("customer_id IS NOT NULL AND location IS NOT NULL").where(F.col("location") != online)
    placed = placed.select(F.struct(*others).alias("row"), "customer_id", "location", at.alias("at")).withColumn("hour", F.floor(F.col("at") / HOUR))
    last = placed.groupBy("customer_id", "hour", "location").agg(F.max("at").alias("at"))
    last = last.select(F.lit(None).cast(placed.schema["row"].dataType).alias("row"), "customer_id", "location", "at", (F.col("hour") + 1).alias("hour"))

    group = Window.partitionBy("customer_id", "hour")
    ordered = group.orderBy("at", "location")
    previous = F.struct(F.lag("location").over(ordered).alias("location"), F.lag("at").over(ordered).alias("at"))
    same_time = group.orderBy("at").rangeBetween(0, 0)
    rows = placed.unionByName(last).withColumns({"previous": previous, "furthest": F.max("location").over(same_time)})
    elsewhere = F.last(F.when(F.col("previous.location") != F.col("location"), F.col("previous.at")), ignorenulls=True)
    rows = rows.withColumn("elsewhere", elsewhere.over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    hit = (F.col("elsewhere") >= F.col("at") - HOUR) | (F.col("furthest") != F.col("location"))
    return rows.where(F.col("row").isNotNull() & hit).select("customer_id", "location", "row.*").select(*tx.columns)


def over_smaller(df: DataFrame, position: str, value: str, combine: Callable[[str], Column]) -> DataFrame:
    """``value`` combined over all rows with a smaller ``position``; no task sees all rows.

    ``df`` has one row for each position, a whole number. Returns ``position``
    and ``value``, NULL where no position is smaller. Positions are summarised in
    aligned blocks of 1, 2, 4, ... ; all smaller ones make up at most one block of
    each size.
    """
    low, high = df.agg(F.min(position), F.max(position)).first()
    if low == high:
        return df.select(position, F.lit(None).cast(df.schema[value].dataType).alias(value))
    levels = F.explode(F.sequence(F.lit(0), F.lit((high - low).bit_length() - 1))).alias("level")
    block = F.expr(f"shiftright(`{position}` - {low}, level)")
    split = df.select(levels, position, value)
    blocks = split.groupBy("level", block.alias("block")).agg(combine(value).alias(value))
    needed = split.where(block % 2 == 1).select(position, "level", (block - 1).alias("block"))
    found = needed.join(blocks, ["level", "block"]).groupBy(position).agg(combine(value).alias(value))
    return df.select(position).join(found, position, "left")


def arrival_lags(tx: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How far each transaction arrived behind the stream: ``transaction_id``, ``lag`` in microseconds.

    A transaction arrives with its first delivery that has a time. Its lag is the
    latest event time among those that arrived strictly earlier, less its own; 0
    if that is negative or nothing arrived earlier. Transactions without arrival
    and arrivals without transaction are left out. ``tx`` holds one row per
    transaction.
    """
    arrived = arrivals.where("received_at IS NOT NULL AND transaction_id IS NOT NULL")
    arrived = arrived.groupBy("transaction_id").agg(F.min(micros(F.col("received_at"))).alias("at"))
    rows = tx.select("transaction_id", micros(F.col("timestamp")).alias("event")).join(arrived, "transaction_id")
    # What arrives within a minute is small enough for one task.
    rows = stored(rows.withColumn("minute", F.floor(F.col("at") / MINUTE)), "arrivals")

    latest = over_smaller(rows.groupBy("minute").agg(F.max("event").alias("event")), "minute", "event", F.max)
    carried = latest.select(F.lit(None).cast("string").alias("transaction_id"), "event", F.lit(-(2**62)).alias("at"), "minute")
    before = Window.partitionBy("minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.unionByName(carried).withColumn("latest", F.max("event").over(before))
    lag = F.greatest(F.lit(0), F.coalesce(F.col("latest") - F.col("event"), F.lit(0)))
    return rows.where("transaction_id IS NOT NULL").select("transaction_id", lag.alias("lag"))


def arrival_lateness(tx: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many transactions arrive each number of minutes late, and how many later than that.

    Minutes are rounded up. ``too_late`` is what a watermark of that many
    minutes would lose.
    """
    late = arrival_lags(tx, arrivals).groupBy(F.ceil(F.col("lag") / MINUTE).alias("minutes_late")).agg(F.count("*").alias("transactions"))
    # Counted from the far end, greater lags have smaller positions.
    counts = stored(late.withColumn("position", -F.col("minutes_late")), "lateness")
    more = over_smaller(counts.select("position", F.col("transactions").alias("too_late")), "position", "too_late", F.sum)
    return counts.join(more, "position").select("minutes_late", "transactions", F.coalesce("too_late", F.lit(0)).alias("too_late"))
