"""Silent stretches in per-camera minute series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MINUTE_US = 60_000_000


def silent_gaps(series: DataFrame, min_missing: int, store_end) -> DataFrame:
    """Stretches of more than ``min_missing`` minutes without a sample, per camera.

    A stretch runs from the minute after a sample (``silent_from``) to the next
    sample of the same camera (``silent_until``, exclusive). A camera that has
    no later sample is silent until ``store_end`` (exclusive), the minute after
    the last sample of the whole store; such rows are ``open_ended``. Repeated
    samples of one minute give an empty stretch and are never reported.

    The series is clustered by camera and sorted by minute once; a camera holds
    at most one row per minute, so its partition is bounded by the length of the
    period, however busy the camera is.
    """
    w = Window.partitionBy("camera_id").orderBy("minute")
    s = series.where(F.col("camera_id").isNotNull() & F.col("minute").isNotNull()).select("camera_id", "minute")
    s = s.withColumn("next_minute", F.lead("minute").over(w))
    until = F.coalesce(F.col("next_minute"), F.lit(store_end).cast("timestamp"))
    missing = F.floor((F.unix_micros(until) - F.unix_micros("minute")) / F.lit(_MINUTE_US)).cast("long") - 1
    out = s.select(
        "camera_id",
        F.col("minute").alias("last_sample"),
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("silent_from"),
        until.alias("silent_until"),
        missing.alias("missing_minutes"),
        F.col("next_minute").isNull().alias("open_ended"),
    )
    return out.where(F.col("missing_minutes") > min_missing)
