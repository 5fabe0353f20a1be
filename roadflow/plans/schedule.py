"""Scheduler-driven jobs: run times to minute keys and backfills over scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadflow.functions import minute_key_start, previous_minute_key, run_clock_time
from roadflow.operators import flow
from roadflow.plans.history import TOP_K, read_top_roads, write_top_roads
from roadflow.plans.landing import land_feed, landed_minutes, register_passages
from roadflow.session import ensure_utc, materialize, run_folder
from roadflow.sinks.tables import compact_minutes, read_stored, replace_partitions
from roadflow.sources import read_job_runs, read_passage_table, table_path
from roadflow.streaming import read_landed


def with_minute_key(runs: DataFrame) -> DataFrame:
    """Runs with ``minute_key``, the key of the minute before the run time (null if unreadable)."""
    return runs.withColumn("minute_key", previous_minute_key(run_clock_time("run_time")))


def run_previous_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduler run with the minute key its minute job works on."""
    ensure_utc(spark)
    return with_minute_key(read_job_runs(spark, table_path(data_dir, "job_runs")))


def top_roads_for_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of every scheduled top-roads run, one result set per run.

    Each distinct minute is computed once from only its partition of the passage
    table and upserted into the top-roads table; runs sharing a minute read the
    same rows back.
    """
    ensure_utc(spark)
    runs = run_previous_minute(spark, data_dir).where(
        (F.col("job_name") == "top_roads") & F.col("minute_key").isNotNull()
    )
    minutes = runs.select(F.col("minute_key").alias("time")).distinct()
    stored = read_passage_table(spark, table_path(data_dir, "passage_history"))
    top = flow.top_roads(flow.road_flow_by_landing_minute(stored.join(minutes, "time", "left_semi")), TOP_K)
    out = run_folder(spark, "top_roads")
    write_top_roads(spark, top, out)
    table = read_top_roads(spark, out)
    tagged = runs.select("run_id", minute_key_start("minute_key").alias("bucket"))
    return tagged.join(table, "bucket").select("run_id", "bucket", "area_id", "road_id", "flow", "rank")


def minutes_in_log(runs: DataFrame) -> DataFrame:
    """What a log of minute jobs leaves for each minute: (time, compactions, rankings, ranks_compacted).

    ``runs`` holds job_name and run_time; jobs other than 'compact' and 'top_roads' and unreadable
    run times are left out. Runs happen in order of run time, compactions first at equal
    times. A minute's top roads are those of its last ranking, which saw the compacted rows
    (``ranks_compacted`` is 1, else 0) if any compaction came before. Later compactions change nothing in them,
    and repeated ones write the same rows.

    All are numbers, as Spark skips the partitions of other minutes only if a comparison selects those it joins.
    """
    timed = with_minute_key(runs).withColumn("at", run_clock_time("run_time"))
    timed = timed.where(F.col("job_name").isin("compact", "top_roads") & F.col("minute_key").isNotNull())
    compacted, ranked = (F.when(F.col("job_name") == job, F.col("at")) for job in ("compact", "top_roads"))
    return timed.groupBy(F.col("minute_key").alias("time")).agg(
        F.count(compacted).alias("compactions"),
        F.count(ranked).alias("rankings"),
        F.when(F.min(compacted) <= F.max(ranked), 1).otherwise(0).alias("ranks_compacted"),
    )


def _top_roads_of(spark: SparkSession, passage_table: str, minutes: DataFrame) -> DataFrame:
    stored = read_passage_table(spark, passage_table).join(minutes.select("time"), "time", "left_semi")
    return flow.top_roads(flow.road_flow_by_landing_minute(stored), TOP_K)


def replay_minute_jobs(spark: SparkSession, runs: DataFrame, landed: str, passage_table: str, top_table: str) -> None:
    """Bring both tables to the state that all ``runs`` would leave, one after the other.

    Each minute is compacted and ranked once, whatever the number of its runs: first come the
    rankings that saw a minute before its compaction, then all compactions, then the other
    rankings. Only the partitions of compacted minutes are rewritten, in at most six files each, and
    each is registered in the catalog. Minutes without landed lines keep their rows.
    """
    ensure_utc(spark)
    minutes = materialize(minutes_in_log(runs))
    before = materialize(_top_roads_of(spark, passage_table, minutes.where("rankings > 0 AND ranks_compacted = 0")))
    wanted = minutes.where("compactions > 0").select("time")
    compact_minutes(read_landed(spark, landed).join(wanted, "time", "left_semi"), passage_table)
    register_passages(spark, passage_table)
    after = _top_roads_of(spark, passage_table, minutes.where("rankings > 0 AND ranks_compacted = 1"))
    ranked = minutes.where("rankings > 0").select(minute_key_start("time").alias("bucket"))
    write_top_roads(spark, before.unionByName(after), top_table, ranked)


def load_passages(spark: SparkSession, data_dir: str, path: str) -> None:
    """Start a passage table at ``path``, partitioned by landing minute, with the stored passages."""
    stored = read_passage_table(spark, table_path(data_dir, "passage_history"))
    # A stated number of tasks isn't merged into fewer: the cost is that of folders, not of rows.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_partitions(stored.repartition(tasks, "time"), path, ["time"])
    register_passages(spark, path)


def _scheduled_tables(spark: SparkSession, data_dir: str, run: str) -> tuple[str, str, str]:
    """Paths of the landed, passage and top-roads tables after all scheduled minute jobs."""
    passages, top_roads = f"{run}/passages", f"{run}/top_roads"
    load_passages(spark, data_dir, passages)
    landed = land_feed(spark, table_path(data_dir, "passage_feed"), run)
    replay_minute_jobs(spark, read_job_runs(spark, table_path(data_dir, "job_runs")), landed, passages, top_roads)
    return landed, passages, top_roads


def scheduled_minute_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-roads table after all scheduled compactions and rankings, in order of their run times.

    The passage table starts with the stored passages; compactions take the passage feed's lines.
    """
    ensure_utc(spark)
    _, _, top_roads = _scheduled_tables(spark, data_dir, run_folder(spark, "minute_jobs"))
    return read_top_roads(spark, top_roads)


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that only ``after`` (roads_added) or only ``before`` (roads_removed) has, counted per ``key``; equal keys are left out."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    rows = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    added, removed = F.greatest("_n", F.lit(0)), F.greatest(-F.col("_n"), F.lit(0))
    return rows.groupBy(key).agg(F.sum(added).alias("roads_added"), F.sum(removed).alias("roads_removed"))


REPAIRS_SCHEMA = StructType([StructField("time", StringType())])


def repair_minute_jobs(spark: SparkSession, runs: DataFrame, landed: str, passage_table: str, top_table: str, repairs: str) -> DataFrame:
    """Compact the landed minutes that no run compacted, and rank those whose top roads are outdated.

    Returns a row for each minute repaired: whether it was compacted, the passages it now has, and the
    top-roads rows that came and went. Only partitions that need a repair are written. The table at ``repairs`` keeps
    the minutes compacted here, as ``runs`` doesn't know them; a second repair finds nothing to do.
    """
    ensure_utc(spark)
    repaired = read_stored(spark, repairs, REPAIRS_SCHEMA).withColumn("compactions", F.lit(1))
    known = minutes_in_log(runs).select("time", "compactions").unionByName(repaired)
    compactions = F.coalesce(F.sum("compactions"), F.lit(0)).alias("compactions")
    # A comparison selects the missed minutes, so that only their folders are read.
    missed = materialize(landed_minutes(spark, landed).join(known, "time", "left").groupBy("time").agg(compactions)).where("compactions = 0").select("time")
    if not missed.isEmpty():
        compact_minutes(read_landed(spark, landed).join(missed, "time", "left_semi"), passage_table)
        register_passages(spark, passage_table)

    # The passages are read once: these counts give both the size of each minute and its top roads.
    counts = read_passage_table(spark, passage_table).groupBy("time", "area_id", "road_id").agg(F.count(F.lit(1)).alias("passages")).persist()
    bucket = minute_key_start("time").alias("bucket")
    minutes = counts.groupBy("time").agg(F.sum("passages").alias("passages")).select("time", bucket, "passages")
    top = materialize(flow.top_roads(flow.road_flow_by_landing_minute(counts, "passages"), TOP_K))
    before = read_top_roads(spark, top_table)
    changes = changed_rows(before, top.select(*before.columns), "bucket")
    compacted = missed.select("time", F.lit(True).alias("compacted"))
    report = minutes.join(compacted, "time", "left").join(changes, "bucket", "left").where("compacted OR roads_added IS NOT NULL")
    report = materialize(
        report.select(
            F.col("bucket").alias("minute"),
            F.coalesce("compacted", F.lit(False)).alias("compacted"),
            "passages",
            F.coalesce("roads_added", F.lit(0)).alias("roads_added"),
            F.coalesce("roads_removed", F.lit(0)).alias("roads_removed"),
        )
    )
    counts.unpersist()
    outdated = report.where("roads_added + roads_removed > 0").select(F.col("minute").alias("bucket"))
    if not outdated.isEmpty():
        write_top_roads(spark, top.join(outdated, "bucket", "left_semi"), top_table, outdated)
    # Noted last: a repair that failed before is done again.
    missed.write.mode("append").parquet(repairs)
    return report


def repair_missed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes that the scheduler's gaps left uncompacted or with outdated top roads, and what their repair changed."""
    ensure_utc(spark)
    run = run_folder(spark, "repair")
    landed, passages, top_roads = _scheduled_tables(spark, data_dir, run)
    runs = read_job_runs(spark, table_path(data_dir, "job_runs"))
    return repair_minute_jobs(spark, runs, landed, passages, top_roads, f"{run}/repairs")
