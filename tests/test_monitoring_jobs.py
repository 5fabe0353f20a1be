"""Monitoring reports agree with their reference SQL and with hand-checked cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadflow.operators import gaps, lateness, routes


def test_silent_gaps_by_hand(spark):
    t = dt.datetime
    rows = [
        ("a", t(2024, 3, 6, 10, 0)),
        ("a", t(2024, 3, 6, 10, 0)),  # repeated sample of one minute
        ("a", t(2024, 3, 6, 10, 45)),
        ("a", t(2024, 3, 6, 10, 46)),
        ("b", t(2024, 3, 6, 9, 0)),
        ("b", None),
        (None, t(2024, 3, 6, 12, 0)),
    ]
    series = spark.createDataFrame(rows, "camera_id string, minute timestamp")
    end = t(2024, 3, 6, 11, 0)
    got = {(r.camera_id, r.last_sample, r.missing_minutes, r.open_ended) for r in gaps.silent_gaps(series, 10, end).collect()}
    assert got == {
        ("a", t(2024, 3, 6, 10, 0), 44, False),
        ("a", t(2024, 3, 6, 10, 46), 13, True),
        ("b", t(2024, 3, 6, 9, 0), 119, True),
    }


def test_route_day_includes_hour_24_and_drops_repeats(spark):
    rows = [
        ("X1", "2024-03-04 24:00:05", "c1", "0001", "1", "01"),  # hour 24: next day
        ("X1", "2024-03-05 08:00:00.0", "c2", "0001", "1", "01"),
        ("X1", "2024-03-05 08:00:00", "c2", "0001", "1", "01"),  # the same stop stored twice
        ("X1", "2024-03-05 08:00:00", "c0", "0002", None, "01"),  # tie in time, ordered by camera
        ("X1", "2024-03-05 25:00:00", "c3", "0001", "1", "01"),  # impossible hour
        ("X1", "2024-03-06 00:00:00", "c4", "0001", "1", "01"),
        ("x1", "2024-03-05 09:00:00", "c5", "0001", "1", "01"),
    ]
    cols = "car string, action_time string, camera_id string, monitor_id string, road_id string, area_id string"
    day_rows = routes.event_day_rows(spark.createDataFrame(rows, cols), "2024-03-05")
    got = routes.plate_routes(day_rows.where(F.col("car") == "X1")).orderBy("seq").collect()
    assert [(r.seq, r.camera_id) for r in got] == [(1, "c1"), (2, "c0"), (3, "c2")]
    assert str(got[0].day) == "2024-03-05"


def test_medians_and_clock_by_hand(spark):
    rows = [("a", v) for v in (-7, 3, 3, 25, None)] + [("b", v) for v in (10, 9, 400)] + [("c", None), ("d", 1), ("d", 100)]
    got = lateness.medians(spark.createDataFrame(rows, "k string, v long"), "k", "v", 10).collect()
    assert sorted(tuple(r) for r in got) == [("a", 3.0), ("b", 10.0), ("d", 50.5)]
    day = dt.datetime(2024, 3, 5)
    arrivals = [(0, 600), (0, 900), (1, 300), (1, 60), (4000, 0), (90000, 5)]  # seconds of arrival and event
    passages = spark.createDataFrame([(day + dt.timedelta(seconds=a), day + dt.timedelta(seconds=e)) for a, e in arrivals], "arrival_ts timestamp, event_ts timestamp")
    clocks = sorted(((r.arrival_ts - day).total_seconds(), r.clock and (r.clock - day).seconds) for r in lateness.with_clock(passages).collect() if r.clock)
    assert clocks == [(1, 900), (1, 900), (4000, 900), (90000, 900)]
