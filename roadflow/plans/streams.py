"""Streaming jobs run over the feeds until the available input is consumed.

Each job starts its Structured Streaming query with an ``availableNow`` trigger
in a fresh run folder, waits for it, and returns the table the query
maintained. Run with a processing-time trigger, the same queries keep running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions import floor_div
from roadflow.session import ensure_utc, run_folder
from roadflow.sinks.tables import path_exists, read_stored
from roadflow.sources import QUARANTINE_SCHEMA, read_feed_stream, read_speed_minutes, read_watch_list, table_path
from roadflow.streaming import (
    CAMERA_SLIDE_S,
    CAMERA_WINDOW_S,
    ROAD_SLIDE_S,
    ROAD_STATE_SCHEMA,
    ROAD_WINDOW_S,
    append_series,
    camera_series_stream,
    camera_windows_stream,
    clean_stream,
    final_windows,
    read_event_windows,
    read_hits,
    read_series_log,
    road_state_event_time_stream,
    road_state_stream,
    run_to_completion,
    watch_stream,
)
from roadflow.sources.schemas import PASSAGE_COLUMNS
from pyspark.sql.types import LongType, StructField, StructType, TimestampType, IntegerType, StringType

VERSIONS = 60
BEFORE_STREAMS = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

_VERSIONS_SCHEMA = StructType(ROAD_STATE_SCHEMA.fields + [StructField("road_bucket", LongType())])

VALID_PASSAGES_SCHEMA = StructType(
    [StructField("feed_partition", IntegerType()), StructField("feed_offset", LongType())]
    + [StructField(c, IntegerType() if c == "speed" else StringType()) for c in PASSAGE_COLUMNS]
    + [
        StructField("event_ts", TimestampType()),
        StructField("arrival_ts", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed_stream(spark, table_path(data_dir, name))


def _road_state_run(spark: SparkSession, data_dir: str) -> str:
    run = run_folder(spark, "road_state")
    run_to_completion(
        road_state_stream(
            _feed(spark, data_dir, "passage_feed"),
            f"{run}/sums",
            f"{run}/versions",
            f"{run}/checkpoints/road_state",
            versions=VERSIONS,
        )
    )
    return run


def road_state_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speed per 30-second window sliding every second, by arrival time, from the passage stream."""
    run = _road_state_run(spark, data_dir)
    windows = final_windows(spark, f"{run}/sums", "road_id", ROAD_WINDOW_S, ROAD_SLIDE_S)
    return windows.withColumn("avg_speed", floor_div("speed_sum", "vehicle_count"))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The versioned road-state table, numbered from 1 for each road's newest window."""
    stored = read_stored(spark, path, _VERSIONS_SCHEMA).drop("road_bucket")
    w = Window.partitionBy("road_id").orderBy(F.desc("window_end"))
    return stored.withColumn("version", F.row_number().over(w))


def road_state_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 60 road-state windows of each road, as the versioned table keeps them."""
    run = _road_state_run(spark, data_dir)
    return read_versions(spark, f"{run}/versions")


def road_state_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each road's most recent non-empty window."""
    return road_state_versions(spark, data_dir).where(F.col("version") == 1).drop("version")


def road_state_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speed per sliding window by event time, without passages behind the watermark; open windows have their values so far."""
    run = run_folder(spark, "road_state_event_time")
    run_to_completion(
        road_state_event_time_stream(
            _feed(spark, data_dir, "passage_feed"), f"{run}/windows", f"{run}/checkpoints/road_state_event_time"
        )
    )
    return read_event_windows(spark, f"{run}/windows")


def watch_list_hits_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list hits of the passage stream, re-reading the list every batch, with their batch id."""
    run = run_folder(spark, "watch")
    wl_path = table_path(data_dir, "watch_list")
    run_to_completion(
        watch_stream(
            _feed(spark, data_dir, "passage_feed"),
            lambda: read_watch_list(spark, wl_path),
            f"{run}/hits",
            f"{run}/checkpoints/watch",
        )
    )
    return read_hits(spark, f"{run}/hits").drop("arrival_day")


def camera_windows_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera speed per 20-second window sliding by 10 seconds, maintained from the camera stream."""
    run = run_folder(spark, "camera_windows")
    run_to_completion(
        camera_windows_stream(_feed(spark, data_dir, "camera_feed"), f"{run}/sums", f"{run}/checkpoints/windows")
    )
    return final_windows(spark, f"{run}/sums", "camera_id", CAMERA_WINDOW_S, CAMERA_SLIDE_S)


def update_series(spark: SparkSession, data_dir: str, series_root: str, run: str) -> None:
    """Bring the series store at ``series_root`` up to date with the camera stream."""
    run_to_completion(
        camera_series_stream(
            _feed(spark, data_dir, "camera_feed"), f"{run}/sums", series_root, f"{run}/checkpoints/series"
        )
    )


def read_series_store(spark: SparkSession, path: str) -> DataFrame:
    return read_series_log(spark, path)


def camera_minute_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One speed sample per camera and minute from the camera stream: the last window ending in the minute."""
    run = run_folder(spark, "camera_series")
    update_series(spark, data_dir, f"{run}/series", run)
    return read_series_store(spark, f"{run}/series")


def load_series_store(spark: SparkSession, data_dir: str, path: str) -> None:
    """Copy the stored minute series into a new series store at ``path``; any sample of a stream is newer."""
    minutes = read_speed_minutes(spark, table_path(data_dir, "speed_minutes"))
    append_series(minutes, path, BEFORE_STREAMS)


def current_series(spark: SparkSession, data_dir: str, run: str) -> str:
    """The series store of ``data_dir`` brought up to date by the camera stream; returns its path."""
    path = f"{run}/series"
    load_series_store(spark, data_dir, path)
    update_series(spark, data_dir, path, run)
    return path


def series_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored series with the stream's minute samples merged in, a new sample replacing the stored one.

    ``store`` names a lasting series store. It is filled from the minute table once; later
    runs only append new samples. By default the store is a new one.
    """
    run = run_folder(spark, "series_upsert")
    if store is None or not path_exists(spark, store):
        store = store or f"{run}/series"
        load_series_store(spark, data_dir, store)
    update_series(spark, data_dir, store, run)
    return read_series_store(spark, store)


def clean_passages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed passages of the passage stream; rejects go to a quarantine table."""
    run = run_folder(spark, "clean")
    run_to_completion(
        clean_stream(
            _feed(spark, data_dir, "passage_feed"), f"{run}/valid", f"{run}/quarantine", f"{run}/checkpoints/clean"
        )
    )
    return spark.read.schema(VALID_PASSAGES_SCHEMA).parquet(f"{run}/valid").drop("batch_id")


def quarantine_of(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(StructType(QUARANTINE_SCHEMA.fields + [StructField("batch_id", LongType())])).parquet(
        f"{run}/quarantine"
    )
