"""Jobs over the stored passage table agree with their reference SQL."""

import os

import pytest

from roadflow.plans import history, history_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "road_flow_minute": history_sql.ROAD_FLOW_MINUTE_SQL,
    "road_rank_minute": history_sql.ROAD_RANK_MINUTE_SQL,
    "top_roads_all_minutes": history_sql.TOP_ROADS_ALL_MINUTES_SQL,
    "top_roads_daily": history_sql.TOP_ROADS_DAILY_SQL,
    "top_roads_previous_minute": history_sql.TOP_ROADS_PREVIOUS_MINUTE_SQL,
    "previous_minute_passages": history_sql.PREVIOUS_MINUTE_PASSAGES_SQL,
    "passages_between": history_sql.PASSAGES_BETWEEN_SQL,
    "passages_of_day": history_sql.PASSAGES_OF_DAY_SQL,
    "flow_by_hour": history_sql.FLOW_BY_HOUR_SQL,
    "flow_by_five_minutes": history_sql.FLOW_BY_FIVE_MINUTES_SQL,
    "flow_by_day": history_sql.FLOW_BY_DAY_SQL,
    "road_speed": history_sql.ROAD_SPEED_SQL,
    "road_windows_event_time": history_sql.ROAD_WINDOWS_EVENT_TIME_SQL,
    "speed_profile_road": history_sql.SPEED_PROFILE_ROAD_SQL,
    "speed_profile_area_hour": history_sql.SPEED_PROFILE_AREA_HOUR_SQL,
    "watch_list_hits_history": history_sql.WATCH_LIST_HITS_HISTORY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(history, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), CASES[name])
