"""Scheduled jobs run again and again on the same tables, feeds without rows, and repeated deliveries.

All feed lines, plates and series are made up for the tests.
"""

import datetime as dt
import glob
import os

import pytest

import run_job
from roadflow.plans import feed, forecast, history, streams
from roadflow.sources import FEED_SCHEMA, HITS_SCHEMA, MODEL_REGISTRY_SCHEMA, read_feed_stream, read_passage_table
from roadflow.streaming import land_stream, run_to_completion

T = dt.datetime
MINUTE = "2024-01-01T10:01:07"


def _line(road, second):
    return "\t".join(["2024-01-01", "0003", "00417", "京A00042", f"2024-01-01 10:00:{second:02d}", "61", road, "2"])


def _land(spark, scratch, rows):
    lines = [(i, 0, None, line, at) for i, (line, at) in enumerate(rows)]
    spark.createDataFrame(lines, "feed_offset long, feed_partition int, feed_key string, line string, arrival_ts timestamp").select(
        *FEED_SCHEMA.names
    ).write.mode("append").parquet(f"{scratch}/feed")
    run_to_completion(land_stream(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/landed", f"{scratch}/checkpoint"))


def test_minute_jobs_keep_one_passage_table_and_one_top_roads_table(spark, scratch):
    landed, passages, top = (f"{scratch}/{name}" for name in ("landed", "passages", "top"))

    def run(run_time):
        run_job.main(["compact", "--run-time", run_time, "--landed", landed, "--passages", passages])
        run_job.main(["top-roads", "--run-time", run_time, "--passages", passages, "--top-roads", top])
        rows = sorted((r.time, r.road_id) for r in read_passage_table(spark, passages).collect())
        return rows, sorted((r.bucket, r.road_id, r.flow, r["rank"]) for r in history.read_top_roads(spark, top).collect())

    _land(spark, scratch, [(_line("7", 1), T(2024, 1, 1, 10, 0, 1)), (_line("8", 2), T(2024, 1, 1, 10, 1, 2))])
    first = run(MINUTE)
    assert first == ([("202401011000", "7")], [(T(2024, 1, 1, 10), "7", 1, 1)])
    assert run(MINUTE) == first
    assert run("2024-01-01T10:31:00") == first
    # A line that arrives late for its minute is there after the next run for that minute.
    _land(spark, scratch, [(_line("7", 3), T(2024, 1, 1, 10, 0, 3))])
    run(MINUTE)
    rows, roads = run("2024-01-01T10:02:00")
    assert rows == [("202401011000", "7"), ("202401011000", "7"), ("202401011001", "8")]
    assert roads == [(T(2024, 1, 1, 10), "7", 2, 1), (T(2024, 1, 1, 10, 1), "8", 1, 1)]


def test_backfill_adds_the_second_delivery_of_a_stored_hit(spark, scratch):
    names = [f for f in HITS_SCHEMA if f.name != "batch_id"]
    hit = (0, 5, T(2024, 1, 1, 10), "2024-01-01", "0003", None, "京A00042", "x", "61", "7", "02")
    hits = spark.createDataFrame([hit], type(HITS_SCHEMA)(names))
    root = os.path.join(scratch, "hits")
    counts = []
    for batch in (hits, hits.union(hits), hits.union(hits), hits):
        feed.append_new_hits(spark, batch, root)
        counts.append(spark.read.parquet(root).count())
    assert counts == [1, 2, 2, 2]


def test_backfill_reads_only_the_arrival_days_of_its_hits(spark, scratch):
    names = [f for f in HITS_SCHEMA if f.name != "batch_id"]
    hits = [(0, day, T(2024, 1, day, 10), "2024-01-01", "0003", None, "京A00042", "x", "61", "7", "02") for day in (1, 2)]
    hits = spark.createDataFrame(hits, type(HITS_SCHEMA)(names))
    feed.append_new_hits(spark, hits, f"{scratch}/hits")
    for file in glob.glob(f"{scratch}/hits/arrival_day=2024-01-01/*/*.parquet"):
        with open(file, "wb") as out:
            out.write(b"damaged on purpose, so that reading it fails")
    feed.append_new_hits(spark, hits.where("feed_offset = 2"), f"{scratch}/hits")
    assert len(glob.glob(f"{scratch}/hits/arrival_day=2024-01-02/*/*.parquet")) == 1


@pytest.mark.parametrize(
    "job",
    [streams.road_state_stream_job, streams.road_state_versions, streams.road_state_latest, streams.road_state_event_time, streams.camera_minute_series_stream],
)
def test_streams_over_a_feed_without_rows_give_no_rows(spark, scratch, job):
    for name in ("passage_feed", "camera_feed"):
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).collect() == []


def test_prediction_uses_the_model_that_training_published(spark, scratch):
    start, speeds = T(2024, 1, 1), [15, 55, 105]
    rows = [(f"cam{p}", start + dt.timedelta(minutes=m), speeds[(m + p) % 3], 1) for m in range(360) for p in range(5)]
    spark.createDataFrame(rows, "camera_id string, minute timestamp, speed_sum long, vehicle_count long").write.parquet(f"{scratch}/speed_minutes.parquet")
    links = [("cam0", p, f"cam{p}") for p in range(5)]
    spark.createDataFrame(links, "target_id string, pos int, camera_id string").write.parquet(f"{scratch}/camera_links.parquet")
    spark.createDataFrame([], MODEL_REGISTRY_SCHEMA).write.parquet(f"{scratch}/model_registry.parquet")
    shared = ["--data", scratch, "--registry", f"{scratch}/registry", "--models", f"{scratch}/models"]
    run_job.main(["train", "--run-time", "2024-01-01T05:59:00", *shared])
    for _ in range(2):
        run_job.main(["predict", "--run-time", "2024-01-01T03:20:00", *shared, "--predictions", f"{scratch}/predictions"])
    got = [tuple(r) for r in forecast.read_predictions(spark, f"{scratch}/predictions").collect()]
    assert got == [(T(2024, 1, 1, 3, 20), "cam0", [1, 5, 10][201 % 3])]
