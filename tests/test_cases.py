"""Fixed cases: ties, minute keys, window boundaries, minute samples, midnight lags, bad lines, labels.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from roadflow.functions import five_minute_label, five_minute_start, hour_label, previous_minute_key, run_clock_time
from roadflow.operators import features, flow, ingest, speed

T = dt.datetime


def test_top_roads_break_ties_by_road_text(spark):
    rows = [("00", "7")] * 3 + [("00", "10")] * 2 + [("00", "2")] * 2 + [("00", "9")] * 2 + [("01", "7")]
    df = spark.createDataFrame([(a, r, "202401011000") for a, r in rows], "area_id string, road_id string, time string")
    top = flow.top_roads(flow.road_flow_by_landing_minute(df), 3)
    got = sorted((r.area_id, r.road_id, r.flow, r.rank) for r in top.collect())
    assert got == [("00", "10", 2, 2), ("00", "2", 2, 3), ("00", "7", 3, 1), ("01", "7", 1, 1)]


def test_previous_minute_keys(spark):
    cases = {
        "2019-01-18T15:51:24.283+08:00": "201901181550",
        "2024-01-01T00:00:10": "202312312359",
        "2024-03-01 00:00:00": "202402292359",
        "2024-03-06T24:00:30": "202403062359",
        "2024-02-30T10:00:00": None,
        "now": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "run_time string")
    got = {r.run_time: r.k for r in df.select("run_time", previous_minute_key(run_clock_time("run_time")).alias("k")).collect()}
    assert got == {**cases, None: None}


def test_road_windows_thirty_seconds_sliding_by_one(spark):
    df = spark.createDataFrame(
        [("r1", 60, T(2024, 1, 1, 10, 0, 0)), ("r1", 65, T(2024, 1, 1, 10, 0, 10))],
        "road_id string, speed int, arrival_ts timestamp",
    )
    w = speed.road_windows(df).collect()
    assert len(w) == 40
    by_end = {r.window_end: (r.speed_sum, r.vehicle_count, r.avg_speed) for r in w}
    for s in range(1, 11):
        assert by_end[T(2024, 1, 1, 10, 0, s)] == (60, 1, 60)
    for s in range(11, 31):
        assert by_end[T(2024, 1, 1, 10, 0, s)] == (125, 2, 62)
    for s in range(31, 41):
        assert by_end[T(2024, 1, 1, 10, 0, s)] == (65, 1, 65)
    latest = speed.latest_versions(speed.road_windows(df), 60).where("version = 1").first()
    assert latest.window_end == T(2024, 1, 1, 10, 0, 40)


def test_minute_sample_is_last_window_not_total(spark):
    df = spark.createDataFrame(
        [("c", v, T(2024, 1, 1, 10, 0, s)) for v, s in [(10, 5), (30, 35), (50, 45), (70, 55)]],
        "camera_id string, speed int, arrival_ts timestamp",
    )
    got = sorted((r.minute, r.speed_sum, r.vehicle_count) for r in speed.minute_samples(speed.camera_windows(df)).collect())
    assert got == [(T(2024, 1, 1, 10, 0), 80, 2), (T(2024, 1, 1, 10, 1), 70, 1)]


def test_features_and_labels_cross_midnight(spark):
    series = spark.createDataFrame(
        [
            ("A", T(2024, 1, 1, 23, 58), 30, 1),
            ("A", T(2024, 1, 2, 0, 0), 50, 1),
            ("A", T(2024, 1, 2, 0, 1), 219, 2),
            ("B", T(2024, 1, 1, 23, 58), 20, 1),
            ("B", T(2024, 1, 1, 23, 59), 25, 1),
        ],
        "camera_id string, minute timestamp, speed_sum long, vehicle_count long",
    )
    links = spark.createDataFrame([("A", 0, "A"), ("A", 1, "B")], "target_id string, pos int, camera_id string")
    feats = features.lag_features(series, links, T(2024, 1, 1, 23, 57), T(2024, 1, 2, 0, 1))
    labels = features.next_minute_labels(series, links)
    rows = {r.minute: (r.features, r.label) for r in feats.join(labels, ["target_id", "minute"]).collect()}
    assert rows == {
        T(2024, 1, 1, 23, 57): ([-1.0] * 6, 3.0),
        T(2024, 1, 1, 23, 59): ([-1.0, -1.0, 30.0, 20.0, -1.0, 25.0], 5.0),
        T(2024, 1, 2, 0, 0): ([30.0, 20.0, -1.0, 25.0, 50.0, -1.0], 10.0),
    }
    assert feats.count() == 5


def test_speed_classes(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 9.9, 10.0, 99.9, 100.0, 259.0]], "s double")
    got = [r.c for r in df.select(features.speed_class(F.col("s")).alias("c")).collect()]
    assert got == [0.0, 0.0, 1.0, 9.0, 10.0, 10.0]


def _feed(spark, lines):
    rows = [(i, 0, None, line, T(2024, 1, 1, 10, 0, i % 60)) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "feed_offset long, feed_partition int, feed_key string, line string, arrival_ts timestamp"
    )


GOOD = ["2024-01-01", "0003", "00417", "京A00042", "2024-01-01 10:00:05", "61", "7", "02"]


def _line(**changes):
    fields = list(GOOD)
    names = ["day", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]
    for k, v in changes.items():
        fields[names.index(k)] = v
    return "\t".join(fields)


def test_bad_lines_get_their_first_failed_check(spark):
    cases = {
        "\t".join(GOOD[:5]): "field_count",
        "\t".join(GOOD + ["x"]): "field_count",
        _line(speed="fast"): "speed",
        _line(speed="61.5"): "speed",
        _line(speed=" 61"): "speed",
        _line(speed="99999999999"): "speed",
        _line(area_id=""): "missing_area_id",
        _line(day="", speed="x"): "missing_day",
        _line(action_time="2024-02-30 10:00:00"): "time",
        _line(action_time="2024-01-01 25:00:00"): "time",
        _line(action_time="2024/01/01 10:00:00"): "time",
    }
    got = {r.line: r.reject_reason for r in ingest.quarantine_passages(_feed(spark, list(cases))).collect()}
    assert got == cases


def test_valid_lines_are_padded_and_roll_hour_24(spark):
    lines = [_line(area_id="2"), _line(area_id="123"), _line(action_time="2024-01-01 24:10:00.5+08:00")]
    rows = ingest.clean_passages(_feed(spark, lines)).orderBy("feed_offset").collect()
    assert [r.area_id for r in rows] == ["02", "123", "02"]
    assert rows[2].event_ts == T(2024, 1, 2, 0, 10, 0)
    assert rows[0].speed == 61 and rows[0].monitor_id == "0003"


def test_period_labels(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 1, 10, 2, 57),), (T(2024, 1, 1, 10, 55, 0),), (T(2024, 1, 1, 23, 57, 0),)], "ts timestamp"
    )
    got = [(r.h, r.f) for r in df.select(hour_label("ts").alias("h"), five_minute_label(five_minute_start("ts")).alias("f")).collect()]
    assert got == [
        ("2024-01-01_10", "2024-01-01 10:00~2024-01-01 10:05"),
        ("2024-01-01_10", "2024-01-01 10:55~2024-01-01 11:00"),
        ("2024-01-01_23", "2024-01-01 23:55~2024-01-01 24:00"),
    ]
