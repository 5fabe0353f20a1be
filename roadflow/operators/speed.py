"""Speed aggregates: per road and camera, sliding windows, minute samples, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import floor_div

_MICROS = 1_000_000


def road_speed(passages: DataFrame, key: str = "road_id") -> DataFrame:
    """Sum, count and rounded-down mean of speeds per ``key``."""
    agg = passages.groupBy(key).agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")
    )
    return agg.withColumn("avg_speed", floor_div("speed_sum", "vehicle_count"))


def camera_speed(events: DataFrame) -> DataFrame:
    """Sum and count of speeds per camera."""
    return events.groupBy("camera_id").agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")
    )


def step_sums(df: DataFrame, key: str, time_col: str, slide_s: int) -> DataFrame:
    """Sum and count of ``speed`` per ``key`` and step of ``slide_s`` seconds: (key, step, speed_sum, vehicle_count).

    Steps begin at multiples of ``slide_s`` seconds since the epoch. Every sliding window is a sum of them.
    """
    micros = F.unix_micros(F.col(time_col))
    steps = df.groupBy(key, (micros - F.pmod(micros, F.lit(slide_s * _MICROS))).alias("_step")).agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")
    )
    return steps.select(key, F.timestamp_micros("_step").alias("step"), "speed_sum", "vehicle_count")


def windows_of_steps(steps: DataFrame, key: str, size_s: int, slide_s: int) -> DataFrame:
    """Windows of ``size_s`` seconds from sums per step, as ``sliding_windows`` gives them."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    start = F.unix_micros("step")
    ends = F.sequence(start + slide_s * _MICROS, start + size_s * _MICROS, F.lit(slide_s * _MICROS).cast("long"))
    ends = steps.select(key, "speed_sum", "vehicle_count", F.explode(ends).alias("_end"))
    out = ends.groupBy(key, "_end").agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))
    return out.select(key, F.timestamp_micros("_end").alias("window_end"), "speed_sum", "vehicle_count")


def sliding_windows(
    df: DataFrame, key: str, time_col: str, size_s: int, slide_s: int
) -> DataFrame:
    """Sum and count of ``speed`` per ``key`` over windows of ``size_s`` seconds sliding by ``slide_s``.

    A row belongs to every window with ``end - size <= t < end``, ends being
    multiples of ``slide_s`` seconds since the epoch. Rows are first summed per
    key and slide step, so a dense feed shrinks before each step is copied into
    its ``size_s / slide_s`` windows. Empty windows give no row.
    """
    return windows_of_steps(step_sums(df, key, time_col, slide_s), key, size_s, slide_s)


def road_windows(passages: DataFrame, time_col: str = "arrival_ts", size_s: int = 30, slide_s: int = 1) -> DataFrame:
    """Road speed over 30-second windows sliding every second, with the rounded-down mean."""
    w = sliding_windows(passages, "road_id", time_col, size_s, slide_s)
    return w.withColumn("avg_speed", floor_div("speed_sum", "vehicle_count"))


def camera_windows(events: DataFrame, time_col: str = "arrival_ts", size_s: int = 20, slide_s: int = 10) -> DataFrame:
    """Camera speed over 20-second windows sliding by 10 seconds."""
    return sliding_windows(events, "camera_id", time_col, size_s, slide_s)


def minute_samples(windows: DataFrame) -> DataFrame:
    """One sample per camera and minute: the non-empty window with the latest end in that minute.

    This is the last window written in the minute, not the minute's total.
    """
    return windows.groupBy("camera_id", F.date_trunc("minute", "window_end").alias("minute")).agg(
        F.max_by(F.struct("speed_sum", "vehicle_count"), "window_end").alias("_w")
    ).select("camera_id", "minute", "_w.speed_sum", "_w.vehicle_count")


def speed_profile(passages: DataFrame, *keys: str) -> DataFrame:
    """Mean, maximum and minimum of non-null speeds per group, as doubles (null when none)."""
    s = F.col("speed").cast("double")
    return passages.groupBy(*keys).agg(
        F.avg(s).alias("avg_speed"), F.max(s).alias("max_speed"), F.min(s).alias("min_speed")
    )


def latest_versions(history: DataFrame, n: int = 60, key: str = "road_id", order: str = "window_end") -> DataFrame:
    """The newest ``n`` rows per key, numbered from 1 for the newest, as ``version``.

    Planned as a window group limit, so each task keeps at most ``n`` rows per key
    before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc(order))
    return history.withColumn("version", F.row_number().over(w)).where(F.col("version") <= n)
