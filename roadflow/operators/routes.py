"""Routes of watched plates: the cameras a plate passed in one day, in time order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock_time

ROUTE_STOP = ["event_ts", "camera_id", "monitor_id", "road_id", "area_id"]


def event_day_rows(passages: DataFrame, day: str) -> DataFrame:
    """Passages whose event time (clock-time rule) falls on ``day``, with ``event_ts``.

    A day's passages are written as that date with hours 00 to 23, or as the
    previous date with hour 24, so the ``action_time`` text lies in a known range;
    that range is given to the scan as a pushed filter before the exact check.
    """
    d = dt.date.fromisoformat(day)
    lo = f"{(d - dt.timedelta(days=1)).isoformat()} 24"
    hi = (d + dt.timedelta(days=1)).isoformat()
    df = passages.where((F.col("action_time") >= lo) & (F.col("action_time") < hi))
    df = df.withColumn("event_ts", clock_time("action_time"))
    return df.where(F.to_date("event_ts") == F.lit(day).cast("date"))


def plate_routes(hits: DataFrame) -> DataFrame:
    """Number each plate's distinct stops of a day in time order.

    ``hits`` holds ``car``, ``event_ts`` and the camera columns of one or more
    days. A passage stored twice is one stop. Ties in time are ordered by the
    camera columns (nulls first), so the numbering repeats run to run. The rows
    are clustered once on (car, day); removing repeats and numbering both reuse
    that clustering, and one plate's day is bounded by how many cameras it can
    pass, so no task holds more than that.
    """
    rows = hits.select("car", F.to_date("event_ts").alias("day"), *ROUTE_STOP)
    rows = rows.repartition("car", "day").dropDuplicates()
    order = [F.col(c).asc_nulls_first() for c in ROUTE_STOP]
    w = Window.partitionBy("car", "day").orderBy(*order)
    return rows.select("car", "day", F.row_number().over(w).alias("seq"), *ROUTE_STOP)
