"""Jobs over the stored passage table (``passage_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from roadflow.functions import clock_time, is_blank, minute_key_start, previous_minute_key, run_clock_time, zero_pad
from roadflow.operators import flow, slices, speed, watchlist
from roadflow.session import ensure_utc, run_folder
from roadflow.sinks.tables import read_stored, upsert_by_key
from roadflow.sources import read_passage_table, read_watch_list, table_path

TOP_K = 3


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_passage_table(spark, table_path(data_dir, "passage_history"))


def road_flow_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per landing minute, area and road over the whole table."""
    return flow.road_flow_by_landing_minute(passages(spark, data_dir))


def road_rank_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road ranked within its area and landing minute; nothing is cut."""
    return flow.rank_roads(road_flow_minute(spark, data_dir))


TOP_ROADS_SCHEMA = StructType(
    [
        StructField("bucket", TimestampType()),
        StructField("area_id", StringType()),
        StructField("road_id", StringType()),
        StructField("flow", LongType()),
        StructField("rank", IntegerType()),
        StructField("day", StringType()),
    ]
)


def write_top_roads(spark: SparkSession, top: DataFrame, path: str, minutes: DataFrame | None = None) -> None:
    """Upsert top-roads rows keyed by (area, minute, road) into a day-partitioned table.

    All stored rows of a minute that ``top`` holds are replaced by its rows, so
    a rerun that breaks a tie differently leaves no extra rows, and only the days
    touched are rewritten. ``minutes`` (bucket) names every minute that was ranked: one
    without passages then loses its stored rows. It keeps one row without a road, which
    readers leave out.
    """
    if minutes is not None:
        top = minutes.select("bucket").distinct().join(top, "bucket", "left")
    rows = top.withColumn("day", F.date_format("bucket", "yyyy-MM-dd"))
    upsert_by_key(spark, rows, path, ["bucket"], "day", TOP_ROADS_SCHEMA)


def read_top_roads(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, TOP_ROADS_SCHEMA).where(F.col("road_id").isNotNull()).drop("day")


def top_roads_all_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the top-roads table: three busiest roads per area in every landing minute."""
    top = flow.top_roads(road_flow_minute(spark, data_dir), TOP_K)
    out = run_folder(spark, "top_roads")
    write_top_roads(spark, top, out)
    return read_top_roads(spark, out)


def top_roads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three busiest roads per area and event-time day."""
    daily = flow.road_flow_by_event_day(passages(spark, data_dir))
    return flow.top_roads(daily, TOP_K, group="day")


def minute_before(spark: SparkSession, run_time: str) -> str:
    """Key 'yyyyMMddHHmm' of the minute before ``run_time``."""
    key = spark.range(1).select(previous_minute_key(run_clock_time(F.lit(run_time)))).first()[0]
    if key is None:
        raise ValueError(f"unreadable run time: {run_time!r}")
    return key


def update_top_roads(spark: SparkSession, passage_table: str, top_table: str, run_time: str) -> DataFrame:
    """Put the top roads of the minute before ``run_time`` into the table at ``top_table``; returns that minute's rows.

    Reads only the minute's partition of the passage table. A minute without passages gets no rows,
    and those it had before go.
    """
    ensure_utc(spark)
    key = minute_before(spark, run_time)
    start = minute_key_start(F.lit(key))
    minute = slices.landing_minute(read_passage_table(spark, passage_table), key)
    top = flow.top_roads(flow.road_flow_by_landing_minute(minute), TOP_K)
    write_top_roads(spark, top, top_table, spark.range(1).select(start.alias("bucket")))
    return read_top_roads(spark, top_table).where(F.col("bucket") == start)


PREVIOUS_MINUTE_RUN = "2024-03-05T08:31:24.283+08:00"


def top_roads_previous_minute(spark: SparkSession, data_dir: str, run_time: str = PREVIOUS_MINUTE_RUN) -> DataFrame:
    """The minute job: top roads of the previous landing minute, upserted into a new top-roads table."""
    return update_top_roads(spark, table_path(data_dir, "passage_history"), run_folder(spark, "top_roads"), run_time)


SLICE_RUN = "2024-03-05T18:01:09.004+08:00"


def previous_minute_passages(spark: SparkSession, data_dir: str, run_time: str = SLICE_RUN) -> DataFrame:
    """Stored passages landed in the minute before ``run_time``, all columns unchanged."""
    ensure_utc(spark)
    key = minute_before(spark, run_time)
    return slices.landing_minute(passages(spark, data_dir), key)


def passages_between(
    spark: SparkSession, data_dir: str, after: str = "2024-03-05 07:30:00", before: str = "2024-03-05 09:00:00"
) -> DataFrame:
    """Passages with event time strictly between two UTC times, with their age in seconds."""
    return slices.time_range(passages(spark, data_dir), after, before)


def passages_of_day(spark: SparkSession, data_dir: str, as_of: str = "2024-03-06", days_ago: int = 1) -> DataFrame:
    """Passages whose day field is the date ``days_ago`` days before ``as_of``."""
    return slices.day_slice(passages(spark, data_dir), as_of, days_ago)


def _area_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = flow.with_event_time(passages(spark, data_dir))
    return df.where(~is_blank("area_id")).withColumn("area_id", zero_pad("area_id", 2))


def flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per area and event hour, labelled 'yyyy-MM-dd_HH'."""
    return flow.flow_by_period(_area_events(spark, data_dir), "area_id", "hour")


def flow_by_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per road and five-minute span of event time."""
    df = flow.with_event_time(passages(spark, data_dir)).where(~is_blank("road_id"))
    return flow.flow_by_period(df, "road_id", "five_minutes")


def flow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per checkpoint and event day."""
    df = flow.with_event_time(passages(spark, data_dir)).where(~is_blank("monitor_id"))
    return flow.flow_by_period(df.withColumn("monitor_id", zero_pad("monitor_id", 4)), "monitor_id", "day")


def road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed sum, count and rounded-down mean per road."""
    df = passages(spark, data_dir).where(F.col("speed").isNotNull() & ~is_blank("road_id"))
    return speed.road_speed(df)


def road_windows_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speed over 30-second windows sliding every second, by event time."""
    df = passages(spark, data_dir).where(F.col("speed").isNotNull() & ~is_blank("road_id"))
    df = df.select("road_id", "speed", clock_time("action_time").alias("event_ts")).where(F.col("event_ts").isNotNull())
    return speed.road_windows(df, time_col="event_ts")


def speed_profile_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum speed per road, as doubles."""
    return speed.speed_profile(passages(spark, data_dir).where(~is_blank("road_id")), "road_id")


def speed_profile_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum speed per area and event hour."""
    df = _area_events(spark, data_dir).withColumn("_hour", F.date_trunc("hour", "event_ts"))
    prof = speed.speed_profile(df, "_hour", "area_id")
    return prof.select(F.date_format("_hour", "yyyy-MM-dd_HH").alias("period"), "area_id", "avg_speed", "max_speed", "min_speed")


def watch_list_hits_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored passage of a watched plate, whenever it was listed."""
    wl = read_watch_list(spark, table_path(data_dir, "watch_list"))
    return watchlist.watchlist_hits(passages(spark, data_dir), wl)
