"""Landing and compaction jobs: raw feed -> landed minute folders -> passage table -> top roads."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import flow
from roadflow.plans.history import TOP_K, minute_before, read_top_roads, write_top_roads
from roadflow.session import ensure_utc, run_folder
from roadflow.sinks.tables import add_partition, compact_minute, compact_minutes, path_exists, read_stored, register_table, table_partitions
from roadflow.sources import PASSAGE_TABLE_SCHEMA, read_feed_stream, read_passage_table, table_path
from roadflow.streaming import LANDED_SCHEMA, TIMESTAMP_TEXT, land_stream, quarantine_stream, read_landed, run_to_completion


def land_feed(spark: SparkSession, feed_path: str, run: str, quarantine: bool = False) -> str:
    """Land a feed into ``<run>/landed`` (and its rejects into ``<run>/quarantine``); returns the landed root."""
    ensure_utc(spark)
    landed = f"{run}/landed"
    run_to_completion(land_stream(read_feed_stream(spark, feed_path), landed, f"{run}/checkpoints/landing"))
    if quarantine:
        run_to_completion(
            quarantine_stream(read_feed_stream(spark, feed_path), f"{run}/quarantine", f"{run}/checkpoints/quarantine")
        )
    return landed


def land_passage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the passage stream unchanged by arrival minute, quarantining invalid lines."""
    run = run_folder(spark, "landing")
    landed = land_feed(spark, table_path(data_dir, "passage_feed"), run, quarantine=True)
    return read_landed(spark, landed).select("time", "line", "feed_partition", "feed_offset", "arrival_ts")


def _table_name(prefix: str, path: str) -> str:
    """A catalog name that belongs to the table's folder, so that later runs find the same entry."""
    return f"{prefix}_{sha256(path.encode()).hexdigest()[:12]}"


def register_passages(spark: SparkSession, table: str) -> None:
    """Enter the passage table at ``table`` and all its partitions into the catalog."""
    register_table(spark, _table_name("passages", table), table, PASSAGE_TABLE_SCHEMA, "time")


def _register_landed(spark: SparkSession, landed: str) -> str:
    """Enter the landed table and all its partitions into the catalog; returns its name there."""
    name = _table_name("landed", landed)
    options = {"timestampFormat": TIMESTAMP_TEXT}
    register_table(spark, name, landed, LANDED_SCHEMA, ["time", "batch_id"], fmt="json", options=options)
    return name


def landed_minutes(spark: SparkSession, landed: str) -> DataFrame:
    """The minutes (time) that have landed lines, from the catalog's partitions: no line is read."""
    partitions = table_partitions(spark, _register_landed(spark, landed))
    return partitions.select(F.regexp_extract("partition", "time=([0-9]+)", 1).alias("time")).distinct()


def landed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the landed table with their record counts, registered in the catalog."""
    run = run_folder(spark, "landing")
    landed = land_feed(spark, table_path(data_dir, "passage_feed"), run)
    _register_landed(spark, landed)
    # Discovering partitions again adds nothing.
    name = _register_landed(spark, landed)
    return spark.table(name).groupBy("time").agg(F.count(F.lit(1)).alias("records"))


COMPACT_RUN = "2024-03-07T08:31:24.283+08:00"


def update_passages(spark: SparkSession, landed: str, table: str, run_time: str) -> DataFrame:
    """Replace the minute before ``run_time`` in the passage table at ``table`` with its landed lines; returns its rows.

    Only the minute's own folder under ``landed`` is listed and read, and only its partition
    is written and registered. A minute without landed lines changes nothing.
    """
    ensure_utc(spark)
    key = minute_before(spark, run_time)
    if path_exists(spark, f"{landed}/time={key}"):
        compact_minute(spark, read_landed(spark, landed, key), table, key)
        name = _table_name("passages", table)
        register_table(spark, name, table, PASSAGE_TABLE_SCHEMA, "time", discover=False)
        add_partition(spark, name, {"time": key})
    return read_stored(spark, table, PASSAGE_TABLE_SCHEMA).where(F.col("time") == key)


def compact_previous_minute(spark: SparkSession, data_dir: str, run_time: str = COMPACT_RUN) -> DataFrame:
    """Land the feed, then run the minute job that compacts the previous landing minute into a new passage table."""
    run = run_folder(spark, "compaction")
    landed = land_feed(spark, table_path(data_dir, "passage_feed"), run)
    return update_passages(spark, landed, f"{run}/passages", run_time)


def compact_feed(spark: SparkSession, feed_path: str, run: str) -> str:
    """Land a feed and compact every landed minute into ``<run>/passages``; returns the table path."""
    landed = land_feed(spark, feed_path, run)
    table = f"{run}/passages"
    compact_minutes(read_landed(spark, landed), table)
    register_passages(spark, table)
    return table


def compact_all_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: compact every landing minute of the passage stream at once."""
    run = run_folder(spark, "compaction")
    return read_passage_table(spark, compact_feed(spark, table_path(data_dir, "passage_feed"), run))


def top_roads_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top roads per area and arrival minute, end to end: landing, compaction, ranking."""
    run = run_folder(spark, "feed_top_roads")
    table = compact_feed(spark, table_path(data_dir, "passage_feed"), run)
    top = flow.top_roads(flow.road_flow_by_landing_minute(read_passage_table(spark, table)), TOP_K)
    out = f"{run}/top_roads"
    write_top_roads(spark, top, out)
    return read_top_roads(spark, out)
