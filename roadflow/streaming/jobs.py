"""Streaming jobs: landing, validation, road state, camera series and watch list.

Sinks that must merge keyed rows use ``foreachBatch`` with idempotent writers
(each batch replaces its own ``batch_id`` partition, or appends rows that name their
batch), so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from roadflow.functions import minute_key
from roadflow.operators.ingest import clean_passages, parse_camera_lines, quarantine_passages, split_valid_rejected
from roadflow.functions import floor_div
from roadflow.operators.speed import latest_versions, minute_samples, step_sums, windows_of_steps
from roadflow.operators.watchlist import feed_hits
from roadflow.session import materialize
from roadflow.sinks.logs import Folding, append_rows, newest_rows
from roadflow.sinks.tables import append_batch, path_exists, read_stored, replace_partitions
from roadflow.sources.schemas import HITS_SCHEMA, SPEED_MINUTES_SCHEMA

# Landed feed rows: JSON text under time=yyyyMMddHHmm/batch_id=n folders.
LANDED_SCHEMA = StructType(
    [
        StructField("line", StringType()),
        StructField("feed_partition", IntegerType()),
        StructField("feed_offset", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("time", StringType()),
        StructField("batch_id", LongType()),
    ]
)
# Microsecond timestamps in landed JSON, so a round trip is exact.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ROAD_STATE_SCHEMA = StructType(
    [
        StructField("road_id", StringType()),
        StructField("window_end", TimestampType()),
        StructField("speed_sum", LongType()),
        StructField("vehicle_count", LongType()),
        StructField("avg_speed", LongType()),
    ]
)

Trigger = dict


def _trigger(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def land_stream(
    feed: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Land feed rows unchanged as JSON text in folders by arrival minute.

    Each micro-batch writes ``time=<minute>/batch_id=<n>`` folders with dynamic
    partition overwrite, so a batch replayed after a failure replaces its own
    folders: restarts neither lose nor repeat rows, and empty batches write
    nothing. Uncommitted output stays in hidden staging folders that readers skip.
    """
    out = feed.select("line", "feed_partition", "feed_offset", "arrival_ts", minute_key("arrival_ts").alias("time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # No shuffle: each input task writes the minutes it holds, so a live batch
        # of a few seconds is written by as many tasks as the feed has partitions.
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.format("json")
            .option("timestampFormat", TIMESTAMP_TEXT)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("time", "batch_id")
            .save(root)
        )

    writer = out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_landed(spark: SparkSession, root: str, minute: str | None = None) -> DataFrame:
    """Landed rows with their ``time`` (minute key) and ``batch_id`` partitions, of all minutes or of one that exists."""
    reader = spark.read.schema(LANDED_SCHEMA).option("timestampFormat", TIMESTAMP_TEXT).option("basePath", root)
    return reader.json(root if minute is None else f"{root}/time={minute}")


def quarantine_stream(feed: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Write invalid feed lines with their reject reason to a quarantine table."""
    writer = (
        quarantine_passages(feed).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start(root)


def clean_stream(
    feed: DataFrame, valid_root: str, rejected_root: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Validate each micro-batch once, writing valid passages and rejects to two tables.

    Both writes of a batch go to its ``batch_id`` partition, so a replayed batch
    replaces its own output and every feed row lands exactly once in one table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, rejected = split_valid_rejected(batch)
        append_batch(valid, valid_root, batch_id)
        append_batch(rejected, rejected_root, batch_id)
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _keep_versions(spark: SparkSession, updates: DataFrame, versions_root: str, n: int) -> None:
    """Merge updated road windows into the versioned table and keep the newest ``n`` per road."""
    updates = latest_versions(updates, n).drop("version").withColumn("road_bucket", F.pmod(F.xxhash64("road_id"), F.lit(64)))
    schema = StructType(ROAD_STATE_SCHEMA.fields + [StructField("road_bucket", LongType())])
    if path_exists(spark, versions_root):
        # At most ``n`` rows per road, computed once.
        updates = materialize(updates)
        stored = spark.read.schema(schema).parquet(versions_root)
        touched = updates.select("road_bucket").distinct()
        stored = stored.join(touched, "road_bucket", "left_semi").join(
            updates.select("road_id", "window_end"), ["road_id", "window_end"], "left_anti"
        )
        updates = materialize(latest_versions(stored.unionByName(updates), n).drop("version"))
    updates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("road_bucket").parquet(
        versions_root
    )


def step_sums_schema(key: str) -> StructType:
    """Stored speed sums per step, with the batch that wrote them as version and the hour of the step as partition."""
    return StructType(
        [
            StructField(key, StringType()),
            StructField("step", TimestampType()),
            StructField("speed_sum", LongType()),
            StructField("vehicle_count", LongType()),
            StructField("version", LongType()),
            StructField("hour", StringType()),
        ]
    )


def _once(sums: DataFrame, key: str) -> DataFrame:
    """Each batch's sums once, also if the batch was replayed."""
    return sums.groupBy(key, "step", "version", "hour").agg(F.first("speed_sum").alias("speed_sum"), F.first("vehicle_count").alias("vehicle_count"))


def _hours_near(hours: set[str], *offsets: int) -> list[dt.datetime]:
    return [dt.datetime.strptime(hour, "%Y%m%d%H") + dt.timedelta(hours=h) for hour in hours for h in offsets]


class StepSums:
    """The table of speed sums per ``key`` and slide step that a stream of arrivals keeps, and the windows in it.

    A batch appends its own sums. A window is added up when it is read, so that each
    second is stored once and not in all its windows. Finished hours hold one row for each key and step.
    """

    def __init__(self, root: str, key: str, size_s: int, slide_s: int) -> None:
        self.root, self.key, self.size_s, self.slide_s = root, key, size_s, slide_s
        self.folding = Folding(root, "hour", step_sums_schema(key), self._folded)

    def _folded(self, stored: DataFrame, batch_id: int) -> DataFrame:
        # The running batch may be replayed, so its rows stay apart from the sums of those before it.
        version = F.when(F.col("version") < batch_id, F.lit(-1)).otherwise(F.col("version")).cast("long")
        merged = _once(stored, self.key).groupBy(self.key, "step", version.alias("version"), "hour")
        return merged.agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))

    def append(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, dt.datetime, dt.datetime, set[str]] | None:
        """Add a batch's sums; returns them (persisted) with their first and last step and their hours, or None."""
        sums = step_sums(batch, self.key, "arrival_ts", self.slide_s).select(
            "*", F.lit(batch_id).cast("long").alias("version"), F.date_format("step", "yyyyMMddHH").alias("hour")
        ).persist()
        # The hours are bounded by the batch's time span, not its row count.
        first, last, hours = sums.agg(F.min("step"), F.max("step"), F.collect_set("hour")).first()
        if first is None:
            sums.unpersist()
            return None
        append_rows(sums, self.root, "hour")
        self.folding.after(batch.sparkSession, hours, batch_id)
        return sums, first, last, set(hours)

    def windows_between(self, spark: SparkSession, first: dt.datetime, last: dt.datetime, hours: set[str]) -> DataFrame:
        """Final values of the windows ending from ``first`` to ``last``; only folders next to ``hours`` are listed, and those that the windows reach read."""
        near = sorted({f"{at:%Y%m%d%H}" for at in _hours_near(hours, -1, 0, 1)})
        folders = [folder for hour in near if path_exists(spark, folder := f"{self.root}/hour={hour}")]
        stored = spark.read.schema(step_sums_schema(self.key)).option("basePath", self.root).parquet(*folders)
        begin, end = F.lit(first - dt.timedelta(seconds=self.size_s)), F.lit(last)
        reached = F.col("hour").between(F.date_format(begin, "yyyyMMddHH"), F.date_format(end, "yyyyMMddHH"))
        needed = stored.where(reached & F.col("step").between(begin, end))
        windows = windows_of_steps(_once(needed, self.key), self.key, self.size_s, self.slide_s)
        return windows.where(F.col("window_end").between(F.lit(first), F.lit(last)))


def final_windows(spark: SparkSession, root: str, key: str, size_s: int, slide_s: int) -> DataFrame:
    """All windows of the table of step sums at ``root``, each with its final values."""
    return windows_of_steps(_once(read_stored(spark, root, step_sums_schema(key)), key), key, size_s, slide_s)


ROAD_WINDOW_S, ROAD_SLIDE_S = 30, 1
CAMERA_WINDOW_S, CAMERA_SLIDE_S = 20, 10


def road_state_stream(
    feed: DataFrame,
    sums_root: str,
    versions_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    size_s: int = ROAD_WINDOW_S,
    slide_s: int = ROAD_SLIDE_S,
    versions: int = 60,
) -> StreamingQuery:
    """Road speed over 30-second windows sliding every second, by arrival time.

    Each micro-batch appends its speed sums per road and second. Windows are
    sums of those (see ``final_windows``), so one that spans batches needs no
    stream state and no row is ever dropped. The versioned road-state table then takes the
    final values of the windows near the batch and keeps the newest ``versions`` of each road.
    Invalid lines are skipped.
    """
    passages = clean_passages(feed).select("road_id", "speed", "arrival_ts")
    table = StepSums(sums_root, "road_id", size_s, slide_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        added = table.append(batch, batch_id)
        if added is None:
            return
        sums, first, last, hours = added
        spark = batch.sparkSession
        windows = table.windows_between(spark, first + dt.timedelta(seconds=slide_s), last + dt.timedelta(seconds=size_s), hours)
        _keep_versions(spark, windows.withColumn("avg_speed", floor_div("speed_sum", "vehicle_count")), versions_root, versions)
        sums.unpersist()

    writer = passages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


_STEP_KEY = ["road_id", "step", "hour"]


def road_state_event_time_stream(
    feed: DataFrame,
    root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    slide_s: int = ROAD_SLIDE_S,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Road speed by the passages' own event time, for windows that slide by ``slide_s`` seconds.

    The watermark trails the newest event time by ``delay``; passages older than
    it are dropped. The state holds one sum per road and second, not one per window. Each micro-batch
    appends the sums that it changed, with their values so far; ``read_event_windows`` adds up the windows,
    closed or still open.
    """
    passages = clean_passages(feed).select("road_id", "speed", "event_ts").withWatermark("event_ts", delay)
    sums = passages.groupBy(F.window("event_ts", f"{slide_s} seconds").alias("w"), "road_id").agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count")
    ).select("road_id", F.col("w.start").alias("step"), "speed_sum", "vehicle_count")
    folding = Folding(root, "hour", step_sums_schema("road_id"), lambda stored, _: newest_rows(stored, _STEP_KEY))

    def write(batch: DataFrame, batch_id: int) -> None:
        span = Observation()
        changed = batch.select("*", F.lit(batch_id).cast("long").alias("version"), F.date_format("step", "yyyyMMddHH").alias("hour"))
        append_rows(changed.observe(span, F.min("hour").alias("first"), F.max("hour").alias("last")), root, "hour")
        if span.get["first"] is not None:
            first, last = (dt.datetime.strptime(span.get[end], "%Y%m%d%H") for end in ("first", "last"))
            hours = (last - first) // dt.timedelta(hours=1) + 1
            # A clock that is years off must not make a batch look through all hours between.
            near = {f"{first + dt.timedelta(hours=h):%Y%m%d%H}" for h in range(hours)} if hours <= 100 else None
            folding.after(batch.sparkSession, near, batch_id)

    writer = sums.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_event_windows(spark: SparkSession, root: str, size_s: int = ROAD_WINDOW_S, slide_s: int = ROAD_SLIDE_S) -> DataFrame:
    """Every window of the event-time table once, with its values so far."""
    sums = newest_rows(read_stored(spark, root, step_sums_schema("road_id")), _STEP_KEY)
    windows = windows_of_steps(sums, "road_id", size_s, slide_s)
    return windows.withColumn("avg_speed", floor_div("speed_sum", "vehicle_count"))


def camera_windows_stream(
    feed: DataFrame,
    sums_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    size_s: int = CAMERA_WINDOW_S,
    slide_s: int = CAMERA_SLIDE_S,
    on_batch: Callable[[StepSums, DataFrame, dt.datetime, dt.datetime, set[str], int], None] | None = None,
) -> StreamingQuery:
    """Camera speed over 20-second windows sliding by 10 seconds, by arrival time.

    Each micro-batch appends its speed sums per camera and step;
    ``final_windows`` reads each window once, with its final values.
    ``on_batch`` receives the table, the batch's sums, their first and last step, their hours and the batch id.
    """
    events = parse_camera_lines(feed).select("camera_id", "speed", "arrival_ts")
    table = StepSums(sums_root, "camera_id", size_s, slide_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        added = table.append(batch, batch_id)
        if added is None:
            return
        if on_batch is not None:
            on_batch(table, *added, batch_id)
        added[0].unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


SERIES_STORE_SCHEMA = StructType(SPEED_MINUTES_SCHEMA.fields + [StructField("day", StringType())])
SERIES_LOG_SCHEMA = StructType(SPEED_MINUTES_SCHEMA.fields + [StructField("written_at", TimestampType()), StructField("day", StringType())])
_SAMPLE_KEY = ["camera_id", "minute", "day"]


def append_series(samples: DataFrame, series_root: str, written_at: dt.datetime) -> None:
    """Add minute samples to the series store; of a camera and minute's samples, readers take that written last."""
    rows = samples.select(*SPEED_MINUTES_SCHEMA.names, F.lit(written_at).alias("written_at"), F.date_format("minute", "yyyy-MM-dd").alias("day"))
    append_rows(rows, series_root, "day")


def read_series_log(spark: SparkSession, series_root: str) -> DataFrame:
    """The series store's current samples: one for each camera and minute."""
    stored = read_stored(spark, series_root, SERIES_LOG_SCHEMA)
    return newest_rows(stored, _SAMPLE_KEY, "written_at").select(*SPEED_MINUTES_SCHEMA.names)


def camera_series_stream(
    feed: DataFrame,
    sums_root: str,
    series_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """One speed sample per camera and minute, merged into the series store.

    After each batch the minutes it touched are re-derived from all sums
    kept so far (the last non-empty window ending in the minute) and appended to the
    series store, where the newest sample counts. Finished days are folded into one sample for each
    camera and minute.
    """
    folding = Folding(series_root, "day", SERIES_LOG_SCHEMA, lambda stored, _: newest_rows(stored, _SAMPLE_KEY, "written_at"))

    def to_series(table: StepSums, sums: DataFrame, first: dt.datetime, last: dt.datetime, hours: set[str], batch_id: int) -> None:
        spark = sums.sparkSession
        minute = F.date_trunc("minute", "window_end").alias("minute")
        touched = windows_of_steps(sums, table.key, table.size_s, table.slide_s).select("camera_id", minute).distinct()
        # All windows of the touched minutes, with final values.
        begin = (first + dt.timedelta(seconds=table.slide_s)).replace(second=0, microsecond=0)
        end = (last + dt.timedelta(seconds=table.size_s)).replace(second=0, microsecond=0) + dt.timedelta(seconds=59)
        windows = table.windows_between(spark, begin, end, hours).select("*", minute)
        samples = minute_samples(windows.join(touched, ["camera_id", "minute"], "left_semi").drop("minute"))
        append_series(samples, series_root, dt.datetime.now(dt.timezone.utc))
        # Windows end in the hours of their steps or the next.
        folding.after(spark, {f"{at:%Y-%m-%d}" for at in _hours_near(hours, 0, 1)}, batch_id)

    return camera_windows_stream(feed, sums_root, checkpoint, trigger, on_batch=to_series)


HITS_TABLE_SCHEMA = StructType(HITS_SCHEMA.fields + [StructField("arrival_day", StringType())])


def with_arrival_day(hits: DataFrame) -> DataFrame:
    """Hits with the day they arrived, by which the hit table is divided."""
    return hits.withColumn("arrival_day", F.date_format("arrival_ts", "yyyy-MM-dd"))


def read_hits(spark: SparkSession, hits_root: str) -> DataFrame:
    return read_stored(spark, hits_root, HITS_TABLE_SCHEMA)


def watch_stream(
    feed: DataFrame,
    load_watch_list: Callable[[], DataFrame],
    hits_root: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    preview_rows: int = 10,
    extra_sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append watch-list hits of each batch to the hit table, re-reading the list every batch.

    An edit to the list affects later batches only. The first ``preview_rows`` raw
    records of each batch are printed. A failing write fails the batch, and a
    replayed batch replaces its own ``batch_id`` partition, so hits never repeat
    there. ``extra_sink`` receives the same hits with their batch id, for example
    ``lambda df, _: append_jdbc(df, url, "hits")`` for a database table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if preview_rows:
            batch.select("feed_partition", "feed_offset", "line", "arrival_ts").show(preview_rows, truncate=False)
        hits = feed_hits(batch, load_watch_list())
        if extra_sink is not None:
            # An edit to the list between two writes must not make the tables differ.
            hits = materialize(hits)
            extra_sink(hits.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        rows = with_arrival_day(hits).withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(rows, hits_root, ["arrival_day", "batch_id"])

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
