"""Jobs over the raw feeds, the scheduler table and the landing path agree with their reference SQL."""

import os

import pytest

from roadflow.plans import feed, feed_sql, landing, schedule
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_passages": (feed, feed_sql.CLEAN_PASSAGES_SQL),
    "quarantine_passages": (feed, feed_sql.QUARANTINE_PASSAGES_SQL),
    "parse_passage_lines": (feed, feed_sql.PARSE_PASSAGE_LINES_SQL),
    "parse_camera_lines": (feed, feed_sql.PARSE_CAMERA_LINES_SQL),
    "flow_by_minute": (feed, feed_sql.FLOW_BY_MINUTE_SQL),
    "camera_speed": (feed, feed_sql.CAMERA_SPEED_SQL),
    "camera_windows": (feed, feed_sql.CAMERA_WINDOWS_SQL),
    "speed_profile_camera_feed": (feed, feed_sql.SPEED_PROFILE_CAMERA_FEED_SQL),
    "watch_list_hits_feed_batch": (feed, feed_sql.WATCH_LIST_HITS_FEED_BATCH_SQL),
    "run_previous_minute": (schedule, feed_sql.RUN_PREVIOUS_MINUTE_SQL),
    "top_roads_for_runs": (schedule, feed_sql.TOP_ROADS_FOR_RUNS_SQL),
}

LANDING_CASES = {
    "land_passage_feed": feed_sql.LAND_PASSAGE_FEED_SQL,
    "landed_partitions": feed_sql.LANDED_PARTITIONS_SQL,
    "compact_previous_minute": feed_sql.COMPACT_PREVIOUS_MINUTE_SQL,
    "compact_all_minutes": feed_sql.COMPACT_ALL_MINUTES_SQL,
    "top_roads_from_feed": feed_sql.TOP_ROADS_FROM_FEED_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    module, sql = CASES[name]
    assert_same_rows(getattr(module, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name", sorted(LANDING_CASES))
def test_landing_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(landing, name)(spark, data_dir), duck(data_dir), LANDING_CASES[name])
