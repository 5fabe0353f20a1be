"""Stream jobs started from the command line, and one that is stopped with files unread. All feed lines are made up."""

import datetime as dt
import os
import time

import pytest

import run_job
from roadflow.plans.live import rows_by_hour, start_stream
from roadflow.sources import FEED_SCHEMA

LINE = "2024-01-01\t0003\t00417\t京A00042\t2024-01-01 10:00:05\t61\t7\t2"


def _deliver(spark, feed, offset, line, hour):
    row = {"feed_offset": offset, "feed_partition": 0, "line": line, "arrival_ts": dt.datetime(2024, 1, 1, hour, 5, offset)}
    rows = [tuple(row.get(name) for name in FEED_SCHEMA.names)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)


def _report(spark, tables):
    return sorted((r.table_name, r.hour.hour, r.row_count, r.vehicles) for r in rows_by_hour(spark, tables).collect())


def test_a_job_goes_on_after_a_stop_midway(spark, scratch):
    feed, tables, checkpoints = f"{scratch}/feed", f"{scratch}/tables", f"{scratch}/checkpoints"
    assert _report(spark, tables) == []
    _deliver(spark, feed, 0, LINE, 10)
    _deliver(spark, feed, 1, LINE, 11)
    (query,) = start_stream(spark, "road-state", feed, tables, checkpoints, {"processingTime": "365 days"}, max_files=1)
    while query.lastProgress is None:
        time.sleep(0.1)
    query.stop()
    assert _report(spark, tables) == [("road_state", 10, 30, 30)]
    for _ in range(2):  # a third start finds nothing new
        run_job.main(["road-state", "--feed", feed, "--tables", tables, "--checkpoints", checkpoints])
        assert _report(spark, tables) == [("road_state", 10, 30, 30), ("road_state", 11, 30, 30)]


def test_a_batch_reads_back_only_hours_that_its_windows_reach(spark, scratch):
    feed, tables = f"{scratch}/feed", f"{scratch}/tables"
    _deliver(spark, feed, 0, LINE, 10)
    for hour in ("09", "11"):
        os.makedirs(folder := f"{tables}/road_sums/hour=20240101{hour}")
        # Made up for the test: any attempt to read the file fails.
        with open(f"{folder}/part-broken.parquet", "w") as broken:
            broken.write("no Parquet")
    run_job.main(["road-state", "--feed", feed, "--tables", tables, "--checkpoints", f"{scratch}/checkpoints"])
    assert _report(spark, tables) == [("road_state", 10, 30, 30)]

def test_landing_and_watch_list_from_the_command_line(spark, scratch):
    feed, listed = f"{scratch}/feed", f"{scratch}/watch_list"
    _deliver(spark, feed, 0, LINE, 10)
    _deliver(spark, feed, 1, "no passage", 10)
    spark.createDataFrame([("京A00042", None)], "car string, listed_at timestamp").write.parquet(listed)
    paths = ["--feed", feed, "--tables", f"{scratch}/tables", "--checkpoints", f"{scratch}/checkpoints"]
    run_job.main(["land", *paths, "--max-files", "1"])
    run_job.main(["watch-list", *paths, "--watch-list", listed])
    got = _report(spark, f"{scratch}/tables")
    assert got == [("landed", 10, 2, None), ("quarantine", 10, 1, None), ("watch_list_hits", 10, 1, None)]


def test_unknown_jobs_and_a_missing_list_are_refused(spark, scratch):
    for job in ("landing", "watch-list"):
        with pytest.raises(ValueError):
            start_stream(spark, job, scratch, f"{scratch}/tables", f"{scratch}/checkpoints")
