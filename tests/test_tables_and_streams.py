"""Table maintenance and streaming behaviour: bounded compaction, reruns, resume, list edits, models.

All feed lines, plates and series are made up for the tests.
"""

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from roadflow.operators import features
from roadflow.operators import forecast as fc
from roadflow.plans import forecast as forecast_jobs
from roadflow.sinks.tables import compact_minute
from roadflow.sources import MODEL_REGISTRY_SCHEMA, read_feed_stream, read_passage_table
from roadflow.streaming import land_stream, read_landed, run_to_completion, watch_stream

T = dt.datetime


def _line(car="京A00042", second=5):
    return "\t".join(["2024-01-01", "0003", "00417", car, f"2024-01-01 10:00:{second:02d}", "61", "7", "02"])


def _write_feed(spark, folder, name, rows):
    """One feed file ``<folder>/<name>.parquet`` holding ``rows`` (offset, partition, line, arrival)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "feed_offset": pa.array([r[0] for r in rows], pa.int64()),
            "feed_partition": pa.array([r[1] for r in rows], pa.int32()),
            "feed_key": pa.array([None] * len(rows), pa.string()),
            "line": pa.array([r[2] for r in rows], pa.string()),
            "arrival_ts": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    # Streams take files by their time, and clocks may give two files the same one.
    at = time.time() + len(os.listdir(folder))
    os.utime(path, (at, at))


def test_compaction_bounds_files_keeps_repeats_and_is_idempotent(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for i in range(12):
        _write_feed(spark, feed, f"f{i:02d}", [(i, 0, _line(second=i), T(2024, 1, 1, 10, 0, i))])
    _write_feed(spark, feed, "f12", [(11, 0, _line(second=11), T(2024, 1, 1, 10, 0, 11))])
    _write_feed(spark, feed, "f13", [(20, 0, _line(second=30), T(2024, 1, 1, 10, 1, 30))])
    landed = os.path.join(scratch, "landed")
    run_to_completion(land_stream(read_feed_stream(spark, feed), landed, os.path.join(scratch, "ck")))
    table = os.path.join(scratch, "passages")
    compact_minute(spark, read_landed(spark, landed), table, "202401011000")
    files = glob.glob(os.path.join(table, "time=202401011000", "*.parquet"))
    assert 1 <= len(files) <= 6
    rows = sorted(tuple(r) for r in read_passage_table(spark, table).collect())
    assert len(rows) == 13 and len(set(rows)) == 12
    assert {r[-1] for r in rows} == {"202401011000"}
    compact_minute(spark, read_landed(spark, landed), table, "202401011000")
    assert sorted(tuple(r) for r in read_passage_table(spark, table).collect()) == rows
    compact_minute(spark, read_landed(spark, landed), table, "202401011005")
    assert sorted(tuple(r) for r in read_passage_table(spark, table).collect()) == rows
    from roadflow.sinks.tables import add_partition, register_table, table_partitions
    from roadflow.sources import PASSAGE_TABLE_SCHEMA

    for _ in range(2):
        register_table(spark, "compacted_passages", table, PASSAGE_TABLE_SCHEMA, "time")
        add_partition(spark, "compacted_passages", {"time": "202401011000"})
    assert [r.partition for r in table_partitions(spark, "compacted_passages").collect()] == ["time=202401011000"]
    assert spark.table("compacted_passages").count() == 13
    assert os.path.isdir(os.path.join(landed, "time=202401011000"))


def test_landing_resumes_without_loss_or_repeats(spark, scratch):
    feed = os.path.join(scratch, "feed")
    _write_feed(spark, feed, "a", [(0, 0, _line(second=1), T(2024, 1, 1, 10, 0, 1))])
    _write_feed(spark, feed, "b", [(1, 0, _line(second=2), T(2024, 1, 1, 10, 0, 2))] * 2)
    landed, ck = os.path.join(scratch, "landed"), os.path.join(scratch, "ck")
    run_to_completion(land_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), landed, ck))
    _write_feed(spark, feed, "c", [(2, 1, "", T(2024, 1, 1, 10, 1, 0))])
    run_to_completion(land_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), landed, ck))
    got = sorted((r.feed_partition, r.feed_offset, r.line, r.time) for r in read_landed(spark, landed).collect())
    assert got == [
        (0, 0, _line(second=1), "202401011000"),
        (0, 1, _line(second=2), "202401011000"),
        (0, 1, _line(second=2), "202401011000"),
        (1, 2, "", "202401011001"),
    ]


def test_watch_list_edits_affect_later_batches_only(spark, scratch):
    feed, wl = os.path.join(scratch, "feed"), os.path.join(scratch, "watch_list")
    schema = "car string, listed_at timestamp"
    spark.createDataFrame([("京A00001", None), ("京A00001", None), (None, None)], schema).write.parquet(wl)
    at = T(2024, 1, 1, 10, 0, 0)
    _write_feed(
        spark, feed, "b1",
        [(0, 0, _line("京A00001"), at), (1, 0, _line("京A00001"), at), (2, 0, _line("京a00001"), at), (3, 0, _line("沪B00002"), at)],
    )
    hits, ck = os.path.join(scratch, "hits"), os.path.join(scratch, "ck")

    def run():
        q = watch_stream(read_feed_stream(spark, feed), lambda: spark.read.parquet(wl), hits, ck, preview_rows=0)
        run_to_completion(q)

    run()
    spark.createDataFrame([("京A00001", None), ("沪B00002", None)], schema).write.mode("overwrite").parquet(wl)
    _write_feed(spark, feed, "b2", [(4, 0, _line("沪B00002"), T(2024, 1, 1, 10, 5, 0))])
    run()
    got = sorted((r.feed_offset, r.car, r.batch_id) for r in spark.read.parquet(hits).collect())
    assert got == [(0, "京A00001", 0), (1, "京A00001", 0), (4, "沪B00002", 1)]


def _learnable_series(spark, start, minutes=360, cameras=5):
    speeds = [15, 55, 105]
    rows = [
        (f"cam{p}", start + dt.timedelta(minutes=m), speeds[(m + p) % 3], 1)
        for m in range(minutes)
        for p in range(cameras)
    ]
    series = spark.createDataFrame(rows, "camera_id string, minute timestamp, speed_sum long, vehicle_count long")
    links = spark.createDataFrame(
        [("cam0", p, f"cam{p}") for p in range(cameras)], "target_id string, pos int, camera_id string"
    )
    return series, links


def test_learnable_series_publishes_and_reloaded_model_predicts_the_same(spark, scratch):
    start = T(2024, 1, 1, 0, 0)
    series, links = _learnable_series(spark, start)
    as_of = start + dt.timedelta(minutes=359)
    registry = os.path.join(scratch, "registry")
    spark.createDataFrame([], MODEL_REGISTRY_SCHEMA).write.parquet(registry)
    result = forecast_jobs.train(spark, series, links, as_of, 6, 0.8, registry, os.path.join(scratch, "models")).collect()
    assert len(result) == 1 and result[0].published and result[0].accuracy > 0.8
    assert result[0].labelled_rows == 355
    entries = spark.read.parquet(registry).collect()
    assert len(entries) == 1 and entries[0].camera_order == [f"cam{p}" for p in range(5)]
    request = start + dt.timedelta(minutes=200)
    times = forecast_jobs.request_times(spark, request)
    preds = forecast_jobs.predict(spark, series, links, spark.read.parquet(registry), times, os.path.join(scratch, "models")).collect()
    # The class of the next minute for the target: speed index (201 + 0) % 3.
    assert preds[0].speed_class == [1, 5, 10][201 % 3]
    loaded = fc.load_models(spark, os.path.join(scratch, "models"), spark.read.parquet(registry)).collect()
    assert loaded[0].num_features == 15 and len(loaded[0].coefficients) == 165
    # The solver is deterministic: refitting the same training rows gives the saved coefficients.
    rows = features.split_sides(features.training_set(series, links, as_of, 6)).where("side = 'train'")
    refit = fc.fit_models(rows).collect()[0]
    assert max(abs(a - b) for a, b in zip(refit.coefficients, loaded[0].coefficients)) < 1e-9


def test_publish_gate_is_strict(spark):
    df = spark.createDataFrame([(0.8,), (0.80001,), (None,), (0.2,)], "accuracy double")
    got = [r.p for r in df.select(fc.publish_gate(F.col("accuracy"), 0.8).alias("p")).collect()]
    assert got == [False, True, False, False]


def test_fit_is_no_worse_than_zero_coefficients():
    import numpy as np

    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 6))
    y = rng.integers(0, 11, size=200)
    w = fc.fit_multinomial(x, y)
    assert fc._nll(w, x, y) <= fc._nll(np.zeros_like(w), x, y)


def _passage(second_of_day, speed=61, road="7"):
    h, rem = divmod(second_of_day, 3600)
    m, s = divmod(rem, 60)
    return "\t".join(["2024-01-01", "0003", "00417", "京A00042", f"2024-01-01 {h:02d}:{m:02d}:{s:02d}", str(speed), road, "02"])


def test_event_time_watermark_drops_late_passages(spark, scratch):
    from roadflow.streaming import read_event_windows, road_state_event_time_stream

    feed, out, ck = (os.path.join(scratch, n) for n in ("feed", "out", "ck"))
    ten = 10 * 3600
    _write_feed(spark, feed, "b1", [(0, 0, _passage(ten, 10), T(2024, 1, 1, 10, 0)), (1, 0, _passage(ten + 1800, 20), T(2024, 1, 1, 10, 30))])

    def run():
        q = road_state_event_time_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), out, ck, delay="10 minutes")
        run_to_completion(q)

    run()
    # Event time 10:00:05 is behind the watermark (10:20) once the first batch is done.
    _write_feed(spark, feed, "b2", [(2, 0, _passage(ten + 5, 99), T(2024, 1, 1, 10, 31)), (3, 0, _passage(ten + 3600, 30), T(2024, 1, 1, 11, 0))])
    run()
    _write_feed(spark, feed, "b3", [(4, 0, _passage(ten + 7200, 40), T(2024, 1, 1, 12, 0))])
    run()
    rows = read_event_windows(spark, out).collect()
    # Open windows are there too, and each window once.
    assert len(rows) == len({r.window_end for r in rows}) == 4 * 30
    early = [r for r in rows if T(2024, 1, 1, 10, 0, 1) <= r.window_end <= T(2024, 1, 1, 10, 0, 30)]
    assert len(early) == 30 and {r.speed_sum for r in early} == {10}
    assert {r.speed_sum for r in rows if r.window_end == T(2024, 1, 1, 10, 30, 1)} == {20}


def test_validation_stream_sends_each_delivery_to_one_table_across_restarts(spark, scratch):
    from roadflow.plans.streams import VALID_PASSAGES_SCHEMA, quarantine_of
    from roadflow.streaming import clean_stream

    feed, ck = os.path.join(scratch, "feed"), os.path.join(scratch, "ck")
    at = T(2024, 1, 1, 10, 0)
    _write_feed(spark, feed, "a", [(0, 0, _passage(36000), at), (1, 0, "bad line", at)])
    _write_feed(spark, feed, "b", [(2, 0, _passage(36001), at)] * 2)

    def run():
        q = clean_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), f"{scratch}/valid", f"{scratch}/quarantine", ck)
        run_to_completion(q)

    run()
    _write_feed(spark, feed, "c", [(3, 0, _passage(36002, speed=-5), at)])
    run()
    valid = sorted(r.feed_offset for r in spark.read.schema(VALID_PASSAGES_SCHEMA).parquet(f"{scratch}/valid").collect())
    rejected = sorted((r.feed_offset, r.reject_reason) for r in quarantine_of(spark, scratch).collect())
    assert valid == [0, 2, 2]
    assert rejected == [(1, "field_count"), (3, "speed")]


def test_road_windows_spanning_batches_add_up(spark, scratch):
    from roadflow.plans.streams import read_versions
    from roadflow.streaming import final_windows, road_state_stream

    feed, ck = os.path.join(scratch, "feed"), os.path.join(scratch, "ck")
    _write_feed(spark, feed, "a", [(0, 0, _passage(36000, 60), T(2024, 1, 1, 10, 0, 0))])
    _write_feed(spark, feed, "b", [(1, 0, _passage(36010, 65), T(2024, 1, 1, 10, 0, 10))])
    q = road_state_stream(read_feed_stream(spark, feed, max_files_per_trigger=1), f"{scratch}/w", f"{scratch}/v", ck)
    run_to_completion(q)
    stored = spark.read.parquet(f"{scratch}/w").collect()
    # Each second is stored once, whatever the number of its windows.
    assert sorted((r.step, r.speed_sum, r.version) for r in stored) == [(T(2024, 1, 1, 10, 0, 0), 60, 0), (T(2024, 1, 1, 10, 0, 10), 65, 1)]
    by_end = {r.window_end: (r.speed_sum, r.vehicle_count) for r in final_windows(spark, f"{scratch}/w", "road_id", 30, 1).collect()}
    assert len(by_end) == 40
    assert by_end[T(2024, 1, 1, 10, 0, 20)] == (125, 2)
    versions = read_versions(spark, f"{scratch}/v").collect()
    assert len(versions) == 40
    newest = [r for r in versions if r.version == 1][0]
    assert newest.window_end == T(2024, 1, 1, 10, 0, 40) and newest.avg_speed == 65
    assert [r.avg_speed for r in versions if r.window_end == T(2024, 1, 1, 10, 0, 20)] == [62]


def test_top_roads_rerun_replaces_the_minute_without_extra_rows(spark, scratch):
    from roadflow.plans.history import read_top_roads, write_top_roads

    schema = "bucket timestamp, area_id string, road_id string, flow long, rank int"
    minute, other = T(2024, 1, 1, 10, 0), T(2024, 1, 1, 10, 1)
    first = spark.createDataFrame([(minute, "00", "7", 2, 1), (minute, "00", "9", 2, 2), (other, "01", "3", 5, 1)], schema)
    path = os.path.join(scratch, "top_roads")
    write_top_roads(spark, first, path)
    # A rerun of the first minute that breaks the tie the other way.
    rerun = spark.createDataFrame([(minute, "00", "9", 2, 1), (minute, "00", "7", 2, 2)], schema)
    write_top_roads(spark, rerun, path)
    write_top_roads(spark, rerun, path)
    got = sorted(tuple(r) for r in read_top_roads(spark, path).collect())
    assert got == [(minute, "00", "7", 2, 2), (minute, "00", "9", 2, 1), (other, "01", "3", 5, 1)]


def test_series_upsert_replaces_same_minute_and_repeats_cleanly(spark, scratch):
    from roadflow.sinks.tables import upsert_by_key
    from roadflow.streaming import SERIES_STORE_SCHEMA

    path = os.path.join(scratch, "series")
    rows = [("c1", T(2024, 1, 1, 10, 0), 50, 1, "2024-01-01"), ("c1", T(2024, 1, 2, 10, 0), 60, 2, "2024-01-02")]
    upsert_by_key(spark, spark.createDataFrame(rows, SERIES_STORE_SCHEMA), path, ["camera_id", "minute"], "day", SERIES_STORE_SCHEMA)
    new = spark.createDataFrame([("c1", T(2024, 1, 1, 10, 0), 70, 1, "2024-01-01")], SERIES_STORE_SCHEMA)
    for _ in range(2):
        upsert_by_key(spark, new, path, ["camera_id", "minute"], "day", SERIES_STORE_SCHEMA)
    got = sorted(tuple(r) for r in spark.read.schema(SERIES_STORE_SCHEMA).parquet(path).collect())
    assert got == [("c1", T(2024, 1, 1, 10, 0), 70, 1, "2024-01-01"), ("c1", T(2024, 1, 2, 10, 0), 60, 2, "2024-01-02")]


def test_prediction_rerun_replaces_rows_of_its_request_time(spark, scratch):
    from roadflow.plans.forecast import read_predictions, write_predictions

    schema = "as_of timestamp, target_id string, speed_class int"
    a, b = T(2024, 1, 1, 6, 0), T(2024, 1, 1, 7, 0)
    path = os.path.join(scratch, "predictions")
    write_predictions(spark, spark.createDataFrame([(a, "t1", 3), (b, "t1", 4)], schema), path)
    write_predictions(spark, spark.createDataFrame([(a, "t1", None)], schema), path)
    write_predictions(spark, spark.createDataFrame([(a, "t1", None)], schema), path)
    got = sorted(((r.as_of, r.target_id, r.speed_class) for r in read_predictions(spark, path).collect()), key=str)
    assert got == [(a, "t1", None), (b, "t1", 4)]


def test_lag_features_of_an_empty_series_are_empty(spark):
    from roadflow.operators import features as feat

    series = spark.createDataFrame([], "camera_id string, minute timestamp, speed_sum long, vehicle_count long")
    links = spark.createDataFrame([("A", 0, "A")], "target_id string, pos int, camera_id string")
    first, last = series.agg(F.min("minute"), F.max("minute")).first()
    assert feat.lag_features(series, links, first, last).count() == 0


def test_both_hit_tables_agree_when_the_list_changes_between_writes(spark, scratch):
    feed, wl = os.path.join(scratch, "feed"), os.path.join(scratch, "watch_list")
    schema = "car string, listed_at timestamp"
    spark.createDataFrame([("京A00001", None)], schema).write.parquet(wl)
    _write_feed(spark, feed, "b", [(0, 0, _line("京A00001"), T(2024, 1, 1, 10, 0)), (1, 0, _line("沪B00002"), T(2024, 1, 1, 10, 0))])
    other = []

    def keep_and_edit(hits, batch_id):
        other.extend(r.feed_offset for r in hits.collect())
        spark.createDataFrame([("沪B00002", None)], schema).write.mode("overwrite").parquet(wl)

    hits = os.path.join(scratch, "hits")
    run_to_completion(
        watch_stream(
            read_feed_stream(spark, feed), lambda: spark.read.parquet(wl), hits, os.path.join(scratch, "ck"),
            preview_rows=0, extra_sink=keep_and_edit,
        )
    )
    assert other == [0] == [r.feed_offset for r in spark.read.parquet(hits).collect()]


def test_text_table_keeps_empty_fields_and_reads_only_plain_speeds(spark, scratch):
    from roadflow.sources import read_passage_text

    folder = os.path.join(scratch, "passages", "time=202401011000")
    os.makedirs(folder)
    fields = ["2024-01-01", "0003", "00417", "京A00042", "2024-01-01 10:00:05"]
    with open(os.path.join(folder, "part-0"), "w", encoding="utf-8") as out:
        for speed, road in (("61", "7"), ("+61", ""), ("-5", '"7')):
            out.write("\t".join([*fields, speed, road, "02"]) + "\n")
    rows = read_passage_text(spark, os.path.join(scratch, "passages")).collect()
    assert [(r.speed, r.road_id, r.time) for r in rows] == [(61, "7", "202401011000"), (None, "", "202401011000"), (-5, '"7', "202401011000")]
