"""Compactions and rankings by a schedule: the replay of a log against its SQL, and against its runs one by one.

All feed lines and run times are made up for the tests.
"""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from roadflow.plans import feed_sql, history, landing, schedule
from roadflow.sinks.tables import replace_partitions, table_partitions
from roadflow.sources import FEED_SCHEMA, PASSAGE_TABLE_SCHEMA, read_feed_stream, read_passage_table
from roadflow.streaming import land_stream, run_to_completion
from tests.compare import assert_same_rows, duck

T = dt.datetime


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_schedule_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(schedule.scheduled_minute_jobs(spark, data_dir), duck(data_dir), feed_sql.SCHEDULED_MINUTE_JOBS_SQL)


def _passages(minute, roads):
    day = "2024-01-01"
    return [(day, "0003", "00417", "京A00042", f"{day} 10:00:00", 61, road, "2", f"2024010110{minute:02d}") for road in roads]


def _tables(spark, scratch, name):
    """A passage table with minutes 0 to 4, and an empty place for the top roads."""
    passages = f"{scratch}/{name}/passages"
    rows = [row for minute, roads in ((0, "77"), (1, "778"), (2, "9"), (3, "5"), (4, "6")) for row in _passages(minute, roads)]
    replace_partitions(spark.createDataFrame(rows, PASSAGE_TABLE_SCHEMA), passages, ["time"])
    return passages, f"{scratch}/{name}/top"


def _state(spark, passages, top):
    stored = sorted((r.time, r.road_id) for r in read_passage_table(spark, passages).collect())
    return stored, sorted((r.bucket, r.road_id, r.flow, r["rank"]) for r in history.read_top_roads(spark, top).collect())


def test_replay_leaves_what_single_runs_leave(spark, scratch):
    lines = [(1, "1"), (1, "1"), (2, "2"), (2, ""), (3, ""), (5, "3")]
    feed = [
        (i, 0, None, "\t".join(["2024-01-01", "0003", "00417", "京A00042", "2024-01-01 10:00:05", "61", road, "2"]), T(2024, 1, 1, 10, minute, i))
        for i, (minute, road) in enumerate(lines)
    ]
    spark.createDataFrame(feed, "feed_offset long, feed_partition int, feed_key string, line string, arrival_ts timestamp").select(*FEED_SCHEMA.names).write.parquet(f"{scratch}/feed")
    landed = f"{scratch}/landed"
    run_to_completion(land_stream(read_feed_stream(spark, f"{scratch}/feed"), landed, f"{scratch}/checkpoint"))
    log = [
        ("top_roads", "2024-01-01T10:01:05.000+08:00"),  # minute 0, never compacted
        ("compact", "2024-01-01 10:01:30"),  # no landed lines: the stored rows stay
        ("top_roads", "2024-01-01T10:02:05"),  # minute 1, before its compaction
        ("compact", "2024-01-01T10:02:20"),
        ("top_roads", "2024-01-01T10:03:05"),  # minute 2, in the second of its compaction
        ("compact", "2024-01-01T10:03:05"),
        ("top_roads", "2024-01-01T10:04:05"),  # minute 3: ranked, compacted to a line without road, ranked again
        ("compact", "2024-01-01T10:04:10"),
        ("top_roads", "2024-01-01T10:04:20"),
        ("compact", "2024-01-01T10:06:01"),  # minute 5, new
        ("top_roads", "2024-01-01T10:06:02"),
        ("top_roads", "2024-01-01T10:31:00"),  # nothing there
        ("train", "2024-01-01T10:05:00"), ("top_roads", "now"), ("compact", None), ("Compact", "2024-01-01T10:05:00"),
    ]
    one_by_one, at_once = _tables(spark, scratch, "single"), _tables(spark, scratch, "replayed")
    clock = lambda run: (run[1].replace("T", " ")[:19], run[0])
    for job, run_time in sorted((run for run in log if run[0] in ("compact", "top_roads") and run[1] not in (None, "now")), key=clock):
        if job == "compact":
            landing.update_passages(spark, landed, one_by_one[0], run_time)
        else:
            history.update_top_roads(spark, *one_by_one, run_time)
    runs = spark.createDataFrame(log, "job_name string, run_time string")
    for _ in range(2):  # the second time on what the first left
        schedule.replay_minute_jobs(spark, runs.where(F.col("job_name") != "top_roads") if _ else runs, landed, *at_once)
        assert _state(spark, *at_once) == _state(spark, *one_by_one)
    stored, roads = _state(spark, *at_once)
    assert {r[:2] for r in roads} == {(T(2024, 1, 1, 10, m), road) for m, road in ((0, "7"), (1, "7"), (1, "8"), (2, "2"), (5, "3"))}
    assert ("202401011003", "") in stored and ("202401011003", "5") not in stored and ("202401011004", "6") in stored
    assert all(len(glob.glob(f"{folder}/*.parquet")) <= 6 for folder in glob.glob(f"{at_once[0]}/time=*"))
    name = landing._table_name("passages", at_once[0])
    assert {r.partition for r in table_partitions(spark, name).collect()} == {f"time=2024010110{m:02d}" for m in range(6)}


def test_a_ranking_without_passages_empties_its_minute(spark, scratch):
    passages, top = _tables(spark, scratch, "t")
    history.update_top_roads(spark, passages, top, "2024-01-01T10:03:05")
    assert history.update_top_roads(spark, passages, top, "2024-01-01T10:02:05").count() == 2
    replace_partitions(spark.createDataFrame(_passages(2, [""]), PASSAGE_TABLE_SCHEMA), passages, ["time"])
    for _ in range(2):
        assert history.update_top_roads(spark, passages, top, "2024-01-01T10:03:05").count() == 0
    assert history.read_top_roads(spark, top).count() == 2


def test_replay_reads_only_minutes_of_its_runs(spark, scratch):
    passages, top = _tables(spark, scratch, "t")
    # Made up for the test: a file that any attempt to read would fail on.
    with open(f"{passages}/time=202401011003/part-broken.parquet", "w") as broken:
        broken.write("no Parquet")
    feed = [(0, 0, "\t".join(["2024-01-01", "0003", "00417", "京A00042", "2024-01-01 10:02:05", "61", "8", "2"]), T(2024, 1, 1, 10, 2))]
    spark.createDataFrame(feed, "feed_offset long, feed_partition int, line string, arrival_ts timestamp").write.parquet(f"{scratch}/feed")
    run_to_completion(land_stream(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/landed", f"{scratch}/checkpoint"))
    log = [
        ("top_roads", "2024-01-01T10:02:05"),  # minute 1, never compacted
        ("top_roads", "2024-01-01T10:02:05"),
        ("compact", "2024-01-01T10:03:05"),  # minute 2
        ("top_roads", "2024-01-01T10:03:06"),
        ("top_roads", None), ("compact", ""), (None, "2024-01-01T10:04:05"),
    ]
    schedule.replay_minute_jobs(spark, spark.createDataFrame(log, "job_name string, run_time string"), f"{scratch}/landed", passages, top)
    ranked = {(r.bucket.minute, r.road_id, r.flow) for r in history.read_top_roads(spark, top).collect()}
    assert ranked == {(1, "7", 2), (1, "8", 1), (2, "8", 1)}
