"""How late passages arrive: behind the feed's clock, and by camera."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.ingest import judged_passages

_US = 1_000_000


def _latest_before(group: Column | str, order: str, value: str) -> Column:
    """The greatest ``value`` of the rows in ``group`` with a strictly smaller ``order``."""
    earlier = Window.partitionBy(group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return F.max(value).over(earlier)


def with_clock(passages: DataFrame) -> DataFrame:
    """Add ``clock``, the latest event time among all passages that arrived strictly earlier; null for the first.

    A running maximum over the whole feed would need all rows in one task. So it is taken within each
    second of arrival, then over the maxima of an hour's seconds, then over those of the hours.
    """
    rows = passages.withColumn("_us", F.unix_micros("arrival_ts")).withColumn("_second", F.floor(F.col("_us") / _US))
    seconds = rows.groupBy("_second").agg(F.max("event_ts").alias("_latest")).withColumn("_hour", F.floor(F.col("_second") / 3600))
    hours = seconds.groupBy("_hour").agg(F.max("_latest").alias("_latest"))
    hours = hours.select("_hour", _latest_before(F.lit(0), "_hour", "_latest").alias("_hours_before"))
    seconds = seconds.select("_second", "_hour", _latest_before("_hour", "_second", "_latest").alias("_seconds_before"))
    before = seconds.join(hours, "_hour").select("_second", F.greatest("_hours_before", "_seconds_before").alias("_before"))
    clock = F.greatest("_before", _latest_before("_second", "_us", "event_ts"))
    return rows.join(before, "_second").withColumn("clock", clock).select(*passages.columns, "clock")


def watermark_losses(passages: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Per hour of arrival and each of ``delays`` (minutes), the passages and those that such a watermark would drop."""
    behind = F.unix_micros("clock") - F.unix_micros("event_ts")
    lost = [F.count_if(behind > minutes * 60 * _US).alias(f"lost_{minutes}") for minutes in delays]
    hours = with_clock(passages).groupBy(F.date_trunc("hour", "arrival_ts").alias("hour")).agg(F.count(F.lit(1)).alias("passages"), *lost)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("delay_minutes"), F.col(f"lost_{m}").alias("lost")) for m in delays]))
    return hours.select("hour", "passages", each.alias("d")).select("hour", "d.delay_minutes", "passages", "d.lost")


def medians(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The exact median of the integers ``value`` for each ``key``, as (key, median); nulls don't count.

    No task holds all values of a key: counts per range of ``width`` show which ranges hold the middle
    values, and only their values are put in order.
    """
    values = rows.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_v"), F.floor(F.col(value) / width).alias("_range"))
    upto = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_range", "_n", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(key)).alias("_all")
    )
    # Ranks from 1; for an odd number of values both are the same.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    end = F.col("_before") + F.col("_n")
    middle = ranges.where((F.col("_before") < high) & (end >= low)).select(key, "_range", "_before", low.alias("_low"), high.alias("_high"))
    counts = values.join(middle, [key, "_range"]).groupBy(key, "_range", "_before", "_low", "_high", "_v").agg(F.count(F.lit(1)).alias("_n"))
    inside = Window.partitionBy(key, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("_n").over(inside)
    placed = counts.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_n"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_start") < F.col(rank)) & (F.col("_end") >= F.col(rank)), F.col("_v")))

    return placed.groupBy(key).agg(((at("_low") + at("_high")) / 2).alias("median"))


def camera_faults(feed: DataFrame) -> DataFrame:
    """Each camera's records, redeliveries, rejects with their main reason, and median delay of the valid records.

    Rows of one feed partition and offset are one record. Lines that name no camera are left out.
    """
    late = F.when(F.col("reject_reason").isNull(), F.unix_micros("arrival_ts") - F.unix_micros("event_ts"))
    rows = judged_passages(feed).withColumn("delay", late)
    records = rows.groupBy("camera_id", "feed_partition", "feed_offset").agg(
        F.min("reject_reason").alias("reject_reason"),
        F.min("delay").alias("delay"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    reasons = records.groupBy("camera_id", "reject_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("deliveries") - 1).alias("redelivered"), F.max("last_arrival").alias("last_arrival")
    )
    rejected = F.col("reject_reason").isNotNull()
    cameras = reasons.groupBy("camera_id").agg(
        F.sum("n").alias("records"),
        F.sum("redelivered").alias("redelivered"),
        F.sum(F.when(rejected, F.col("n")).otherwise(0)).alias("rejected"),
        F.min(F.when(rejected, F.struct(-F.col("n"), "reject_reason")))["reject_reason"].alias("main_reason"),
        F.max("last_arrival").alias("last_arrival"),
    )
    delays = medians(records, "camera_id", "delay", _US)
    return cameras.join(delays, "camera_id", "left").select(
        "camera_id", "records", "redelivered", "rejected", "main_reason", (F.col("median") / _US).alias("median_delay_s"), "last_arrival"
    )
