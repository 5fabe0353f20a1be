"""Final tables of the streaming jobs agree with their reference SQL over the whole feed."""

import os

import pytest

from roadflow.plans import streams, streams_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "road_state_stream_job": streams_sql.ROAD_STATE_STREAM_SQL,
    "road_state_versions": streams_sql.ROAD_STATE_VERSIONS_SQL,
    "road_state_latest": streams_sql.ROAD_STATE_LATEST_SQL,
    "camera_windows_stream_job": streams_sql.CAMERA_WINDOWS_STREAM_SQL,
    "camera_minute_series_stream": streams_sql.CAMERA_MINUTE_SERIES_STREAM_SQL,
    "series_upsert": streams_sql.SERIES_UPSERT_SQL,
    "clean_passages_stream": streams_sql.CLEAN_PASSAGES_STREAM_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(streams, name)(spark, data_dir), duck(data_dir), CASES[name])


def test_watch_hits_stream_matches_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    hits = streams.watch_list_hits_stream_job(spark, data_dir)
    assert hits.where("batch_id IS NULL").count() == 0
    assert_same_rows(hits.drop("batch_id"), duck(data_dir), streams_sql.WATCH_LIST_HITS_STREAM_SQL)
