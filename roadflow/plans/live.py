"""The live stream jobs on lasting tables: landing, road state, watch list and camera series.

Each job takes the path of its feed, the folder that holds its tables, and its checkpoint
folder. Stopped and started again with the same three, it goes on where it left off. Jobs don't
share tables, so any of them run side by side in one application or in several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.plans.streams import VERSIONS, read_series_store, read_versions
from roadflow.session import ensure_utc
from roadflow.sinks.tables import path_exists, read_stored
from roadflow.sources import QUARANTINE_SCHEMA, read_feed_stream, read_watch_list
from roadflow.streaming import (
    LANDED_SCHEMA,
    camera_series_stream,
    land_stream,
    quarantine_stream,
    read_hits,
    read_landed,
    road_state_stream,
    watch_stream,
)

STREAM_JOBS = ("land", "road-state", "watch-list", "camera-series")


def start_stream(
    spark: SparkSession,
    job: str,
    feed_path: str,
    tables: str,
    checkpoints: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    watch_list: str | None = None,
    preview_rows: int = 0,
) -> list[StreamingQuery]:
    """Start one of ``STREAM_JOBS`` and return its running queries.

    ``max_files`` bounds the feed files of a micro-batch, so that a backlog is worked off in
    steps. By default a job ends once it has read what is there; a ``trigger`` like
    ``{"processingTime": "10 seconds"}`` keeps it running. The watch-list job reads the list at
    ``watch_list`` anew for every batch.
    """
    ensure_utc(spark)

    def feed() -> DataFrame:
        return read_feed_stream(spark, feed_path, max_files)

    if job == "land":
        return [
            land_stream(feed(), f"{tables}/landed", f"{checkpoints}/landed", trigger),
            quarantine_stream(feed(), f"{tables}/quarantine", f"{checkpoints}/quarantine", trigger),
        ]
    checkpoint = f"{checkpoints}/{job}"
    if job == "road-state":
        return [road_state_stream(feed(), f"{tables}/road_sums", f"{tables}/road_state", checkpoint, trigger, versions=VERSIONS)]
    if job == "camera-series":
        return [camera_series_stream(feed(), f"{tables}/camera_sums", f"{tables}/camera_series", checkpoint, trigger)]
    if job != "watch-list":
        raise ValueError(f"unknown stream job {job!r}; one of {', '.join(STREAM_JOBS)}")
    if watch_list is None:
        raise ValueError("the watch-list job needs the path of the list")
    hits = f"{tables}/watch_list_hits"
    return [watch_stream(feed(), lambda: read_watch_list(spark, watch_list), hits, checkpoint, trigger, preview_rows)]


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root) if path_exists(spark, root) else spark.createDataFrame([], LANDED_SCHEMA)


def rows_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """What the live tables under ``tables`` hold: rows and vehicles per table and hour.

    Rows count in the hour of their arrival, the end of their window or their minute; ``vehicles`` is null for
    tables that don't count them. Tables that no job has written yet have no rows here.
    """
    ensure_utc(spark)
    stored = {
        "landed": (_landed(spark, f"{tables}/landed"), "arrival_ts"),
        "quarantine": (read_stored(spark, f"{tables}/quarantine", QUARANTINE_SCHEMA), "arrival_ts"),
        "watch_list_hits": (read_hits(spark, f"{tables}/watch_list_hits"), "arrival_ts"),
        "road_state": (read_versions(spark, f"{tables}/road_state"), "window_end"),
        "camera_series": (read_series_store(spark, f"{tables}/camera_series"), "minute"),
    }
    report = None
    for name, (rows, time) in stored.items():
        vehicles = F.col("vehicle_count") if "vehicle_count" in rows.columns else F.lit(None)
        hours = rows.groupBy(F.lit(name).alias("table_name"), F.date_trunc("hour", time).alias("hour")).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(vehicles.cast("long")).alias("vehicles")
        )
        report = hours if report is None else report.unionByName(hours)
    return report
