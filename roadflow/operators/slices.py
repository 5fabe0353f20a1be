"""Time slices of the stored passage table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock_time


def landing_minute(passages: DataFrame, key: str) -> DataFrame:
    """Rows landed in minute ``key`` ('yyyyMMddHHmm'); a partition filter on ``time``."""
    return passages.where(F.col("time") == F.lit(key))


def time_range(passages: DataFrame, after, before) -> DataFrame:
    """Rows whose event time lies strictly between ``after`` and ``before``.

    Adds ``event_ts`` and ``age_s``, the whole seconds from the event to ``before``.
    Rows whose time cannot be read are left out.
    """
    lo = F.lit(after).cast("timestamp")
    hi = F.lit(before).cast("timestamp")
    df = passages.withColumn("event_ts", clock_time("action_time"))
    df = df.where((F.col("event_ts") > lo) & (F.col("event_ts") < hi))
    return df.withColumn("age_s", F.unix_seconds(hi) - F.unix_seconds("event_ts"))


def day_slice(passages: DataFrame, as_of, days_ago: int = 0) -> DataFrame:
    """Rows whose ``day`` text equals the date ``days_ago`` days before ``as_of``."""
    wanted = F.date_format(F.date_sub(F.lit(as_of).cast("date"), days_ago), "yyyy-MM-dd")
    return passages.where(F.col("day") == wanted)
