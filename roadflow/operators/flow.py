"""Passage counts per road and period, road ranking and top-k per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import (
    clock_time,
    day_label,
    five_minute_label,
    five_minute_start,
    hour_label,
    is_blank,
    minute_key,
    minute_key_start,
    zero_pad,
)


def _with_area(passages: DataFrame) -> DataFrame:
    return passages.where(~is_blank("road_id") & ~is_blank("area_id")).withColumn("area_id", zero_pad("area_id", 2))


def road_flow_by_landing_minute(passages: DataFrame, count: str | None = None) -> DataFrame:
    """Rows per landing minute, area and road: (bucket, area_id, road_id, flow).

    Rows without a road or area are left out; areas are padded to two digits,
    roads compared exactly. Grouping is on the text key, converted to a time after
    the aggregation so the partial aggregate stays narrow. If the rows are sums of equal
    passages, ``count`` names the column that says how many.
    """
    number = F.sum(count) if count else F.count(F.lit(1))
    counted = _with_area(passages).groupBy("time", "area_id", "road_id").agg(number.alias("flow"))
    return counted.select(minute_key_start("time").alias("bucket"), "area_id", "road_id", "flow")


def road_flow_by_event_day(passages: DataFrame) -> DataFrame:
    """Rows per event-time day, area and road: (day, area_id, road_id, flow)."""
    df = _with_area(passages).withColumn("event_ts", clock_time("action_time")).where(F.col("event_ts").isNotNull())
    return df.groupBy(F.to_date("event_ts").alias("day"), "area_id", "road_id").agg(F.count(F.lit(1)).alias("flow"))


def rank_roads(flow: DataFrame, group: str = "bucket") -> DataFrame:
    """Number roads within each ``group`` and area by falling flow, ties by road id as text."""
    w = Window.partitionBy(group, "area_id").orderBy(F.desc("flow"), F.asc("road_id"))
    return flow.withColumn("rank", F.row_number().over(w))


def top_roads(flow: DataFrame, k: int = 3, group: str = "bucket") -> DataFrame:
    """At most ``k`` roads per group and area, even with ties.

    ``row_number() <= k`` is planned as a window group limit, which trims each
    group to ``k`` rows on the map side before the shuffle.
    """
    return rank_roads(flow, group).where(F.col("rank") <= k)


_GRAINS = ("hour", "five_minutes", "day", "minute")


def flow_by_period(passages: DataFrame, key: str, grain: str, time_col: str = "event_ts") -> DataFrame:
    """Rows per period of ``time_col`` and ``key``, under the period's text label.

    ``grain`` is 'hour' ('yyyy-MM-dd_HH'), 'five_minutes' ('yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm'),
    'day' ('yyyy-MM-dd') or 'minute' ('yyyyMMddHHmm'). Periods are grouped as
    truncated times and labelled after the aggregation.
    """
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {_GRAINS}")
    t = F.col(time_col)
    start = {
        "hour": F.date_trunc("hour", t),
        "five_minutes": five_minute_start(t),
        "day": F.date_trunc("day", t),
        "minute": F.date_trunc("minute", t),
    }[grain]
    counted = passages.groupBy(start.alias("_start"), key).agg(F.count(F.lit(1)).alias("flow"))
    label = {
        "hour": hour_label("_start"),
        "five_minutes": five_minute_label("_start"),
        "day": day_label("_start"),
        "minute": minute_key("_start"),
    }[grain]
    return counted.select(label.alias("period"), key, "flow")


def with_event_time(passages: DataFrame) -> DataFrame:
    """Stored passages with ``event_ts`` read by the clock-time rule; unreadable rows dropped."""
    return passages.withColumn("event_ts", clock_time("action_time")).where(F.col("event_ts").isNotNull())
