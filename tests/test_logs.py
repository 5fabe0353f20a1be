"""Append-only tables: replays and late batches count once, and finished partitions are few files.

All feed lines are made up for the tests.
"""

import datetime as dt
import glob
import os

import pytest

from roadflow.sinks.logs import newest_rows
from roadflow.sources import FEED_SCHEMA, read_feed_stream
from roadflow.streaming import camera_series_stream, final_windows, read_series_log, road_state_stream, run_to_completion
from roadflow.streaming.jobs import StepSums, append_series

T = dt.datetime


def _add(spark, folder, lines):
    rows = [(i, 0, None, line, at) for i, (line, at) in enumerate(lines)]
    spark.createDataFrame(rows, "feed_offset long, feed_partition int, feed_key string, line string, arrival_ts timestamp").select(
        *FEED_SCHEMA.names
    ).coalesce(1).write.mode("append").parquet(folder)


def _passage(speed):
    return "\t".join(["2024-01-01", "0003", "00417", "京A00042", "2024-01-01 10:00:00", str(speed), "7", "02"])


def _files(root):
    return {os.path.basename(p): len(glob.glob(f"{p}/*.parquet")) for p in glob.glob(f"{root}/*=*")}


def test_finished_hours_are_folded_and_keep_their_windows(spark, scratch):
    feed, sums = f"{scratch}/feed", f"{scratch}/sums"

    def run():
        run_to_completion(road_state_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), sums, f"{scratch}/v", f"{scratch}/ck"))

    for second in (0, 1, 1, 59):
        _add(spark, feed, [(_passage(10 + second), T(2024, 1, 1, 10, 59, second))])
    run()
    assert _files(sums) == {"hour=2024010110": 4}
    before = {tuple(r) for r in final_windows(spark, sums, "road_id", 30, 1).collect()}
    _add(spark, feed, [(_passage(90), T(2024, 1, 1, 11, 0, 5))])  # after a restart
    run()
    assert _files(sums) == {"hour=2024010110": 1, "hour=2024010111": 1}
    after = {r.window_end: tuple(r) for r in final_windows(spark, sums, "road_id", 30, 1).collect()}
    assert {w for end, w in after.items() if end <= T(2024, 1, 1, 11, 0, 5)} == {w for w in before if w[1] <= T(2024, 1, 1, 11, 0, 5)}
    assert after[T(2024, 1, 1, 11, 0, 6)][2:] == (10 + 59 + 90, 2)


def test_a_replayed_batch_counts_once_even_if_its_hour_was_folded(spark, scratch):
    table = StepSums(f"{scratch}/sums", "road_id", 30, 1)
    schema = "road_id string, speed int, arrival_ts timestamp"
    first = spark.createDataFrame([("7", 10, T(2024, 1, 1, 10, 0, 0)), ("7", 20, T(2024, 1, 1, 11, 0, 0))], schema)
    second = spark.createDataFrame([("7", 5, T(2024, 1, 1, 10, 0, 0)), ("7", 6, T(2024, 1, 1, 11, 0, 0))], schema)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):  # each stopped before it was noted as done
        table.append(batch, batch_id)[0].unpersist()
    got = {r.window_end: (r.speed_sum, r.vehicle_count) for r in final_windows(spark, table.root, "road_id", 30, 1).collect()}
    assert got[T(2024, 1, 1, 10, 0, 1)] == (15, 2) and got[T(2024, 1, 1, 11, 0, 30)] == (26, 2) and len(got) == 60


def test_the_newest_partition_is_folded_when_it_has_many_files(spark, scratch):
    table = StepSums(f"{scratch}/sums", "road_id", 30, 1)
    table.folding.most_files = 3
    for batch_id in range(9):
        batch = spark.createDataFrame([("7", 1, T(2024, 1, 1, 10, 0, 0))], "road_id string, speed int, arrival_ts timestamp")
        table.append(batch, batch_id)[0].unpersist()
        assert _files(table.root)["hour=2024010110"] <= 3
    assert {(r.speed_sum, r.vehicle_count) for r in final_windows(spark, table.root, "road_id", 30, 1).collect()} == {(9, 9)}


def test_series_store_takes_the_newest_sample_and_folds_finished_days(spark, scratch):
    feed, store = f"{scratch}/feed", f"{scratch}/series"
    old = [("000000000001", T(2024, 1, 1, 23, 59), 999, 9), ("000000000001", T(2024, 1, 1, 12, 0), 50, 1)]
    append_series(spark.createDataFrame(old, "camera_id string, minute timestamp, speed_sum long, vehicle_count long"), store, T(1970, 1, 1))
    line = lambda speed: f"000000000001\tx\ty\t{speed}\tz"
    for speed, at in ((30, T(2024, 1, 1, 23, 59, 5)), (40, T(2024, 1, 1, 23, 59, 25)), (60, T(2024, 1, 2, 0, 0, 31))):
        _add(spark, feed, [(line(speed), at)])
    run_to_completion(camera_series_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), f"{scratch}/sums", store, f"{scratch}/ck"))
    got = {r.minute: (r.speed_sum, r.vehicle_count) for r in read_series_log(spark, store).collect()}
    # The window from 23:59:30 to 23:59:50 is empty; the last with an event ends at 23:59:40.
    assert got == {T(2024, 1, 1, 12, 0): (50, 1), T(2024, 1, 1, 23, 59): (40, 1), T(2024, 1, 2, 0, 0): (60, 1)}
    assert _files(store)["day=2024-01-01"] == 1


def test_event_time_windows_are_complete(spark, data_root):
    from roadflow.operators.speed import road_windows
    from roadflow.plans import feed, streams

    data_dir = os.path.join(data_root, "sf0.001")
    got = {tuple(r) for r in streams.road_state_event_time(spark, data_dir).collect()}
    want = {tuple(r) for r in road_windows(feed.clean_passages(spark, data_dir), "event_ts").select("road_id", "window_end", "speed_sum", "vehicle_count", "avg_speed").collect()}
    assert got == want and len(got) == 65882


def test_tasks_share_the_rows_of_a_large_file_before_merging_them(spark, scratch):
    spark.range(100).selectExpr("id % 60 k", "id v", "id version").coalesce(1).write.parquet(f"{scratch}/log")
    newest = newest_rows(spark.read.parquet(f"{scratch}/log"), ["k"])
    assert sorted(map(tuple, newest.collect())) == sorted((k, v, v) for v in range(40, 100) for k in [v % 60])
    plan = newest._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]
