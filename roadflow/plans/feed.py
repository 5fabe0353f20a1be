"""Jobs over the raw feeds (``passage_feed``, ``camera_feed``) run as batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import flow, ingest, speed, watchlist
from roadflow.session import ensure_utc, materialize, run_folder
from roadflow.sinks.tables import path_exists
from roadflow.streaming import read_hits, with_arrival_day
from roadflow.sources import QUARANTINE_SCHEMA, read_feed, read_watch_list, table_path


def passage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, table_path(data_dir, "passage_feed"))


def camera_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, table_path(data_dir, "camera_feed"))


def clean_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines as typed passages with padded ids and an event time."""
    return ingest.clean_passages(passage_feed(spark, data_dir))


def quarantine_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed lines with the reason they were rejected, written to a quarantine table."""
    out = run_folder(spark, "quarantine")
    ingest.quarantine_passages(passage_feed(spark, data_dir)).write.parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


def parse_passage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line split into its eight positional fields, nothing rejected."""
    return ingest.parse_passage_lines(passage_feed(spark, data_dir))


def parse_camera_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera events (camera, speed) from raw camera lines."""
    return ingest.parse_camera_lines(camera_feed(spark, data_dir))


def flow_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid passages per camera and event minute, keyed 'yyyyMMddHHmm'."""
    return flow.flow_by_period(clean_passages(spark, data_dir), "camera_id", "minute")


def camera_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed sum and event count per camera over the whole camera stream."""
    return speed.camera_speed(parse_camera_lines(spark, data_dir))


def camera_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera speed per 20-second window sliding by 10 seconds, by arrival time."""
    return speed.camera_windows(parse_camera_lines(spark, data_dir))


def speed_profile_camera_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum speed per camera and arrival hour."""
    df = clean_passages(spark, data_dir).withColumn("_hour", F.date_trunc("hour", "arrival_ts"))
    prof = speed.speed_profile(df, "_hour", "camera_id")
    return prof.select(
        F.date_format("_hour", "yyyy-MM-dd_HH").alias("period"), "camera_id", "avg_speed", "max_speed", "min_speed"
    )


def append_new_hits(spark: SparkSession, hits: DataFrame, hits_root: str, batch_id: int = -1) -> None:
    """Append hits to the hit table, leaving out deliveries it already holds.

    Deliveries are counted: if a record came twice and is stored once (by the streaming
    job or an earlier backfill), one more row is added. A rerun appends nothing. Only the
    days from the first to the last arrival in ``hits`` are read from the table.
    """
    hits = with_arrival_day(hits)
    if path_exists(spark, hits_root):
        hits = materialize(hits)
        first, last = hits.agg(F.min("arrival_day"), F.max("arrival_day")).first()
        stored = read_hits(spark, hits_root).where(F.col("arrival_day").between(F.lit(first), F.lit(last)))
        hits = hits.exceptAll(stored.select(*hits.columns))
    rows = hits.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("append").partitionBy("arrival_day", "batch_id").parquet(hits_root)


def watch_list_hits_feed_batch(spark: SparkSession, data_dir: str, hits_root: str | None = None) -> DataFrame:
    """Watch-list hits of the whole passage feed in one batch, appended to the hit table.

    ``hits_root`` is the table that the streaming job keeps, by default a new one. Returns all hits in it.
    """
    hits = watchlist.feed_hits(passage_feed(spark, data_dir), read_watch_list(spark, table_path(data_dir, "watch_list")))
    out = hits_root or run_folder(spark, "hits")
    append_new_hits(spark, hits, out)
    return read_hits(spark, out).drop("batch_id", "arrival_day")
