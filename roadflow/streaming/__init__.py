"""Structured Streaming jobs over the raw feeds.

Each job takes a streaming DataFrame (see ``roadflow.sources.read_feed_stream``),
output and checkpoint locations and a trigger, and returns the started query.
Progress lives in the checkpoint, so a stopped job resumes where it left off.
"""

from roadflow.streaming.jobs import (
    CAMERA_SLIDE_S,
    CAMERA_WINDOW_S,
    LANDED_SCHEMA,
    ROAD_SLIDE_S,
    ROAD_STATE_SCHEMA,
    ROAD_WINDOW_S,
    SERIES_STORE_SCHEMA,
    TIMESTAMP_TEXT,
    append_series,
    camera_series_stream,
    camera_windows_stream,
    clean_stream,
    land_stream,
    quarantine_stream,
    final_windows,
    read_event_windows,
    read_hits,
    read_landed,
    read_series_log,
    road_state_event_time_stream,
    road_state_stream,
    run_to_completion,
    watch_stream,
    with_arrival_day,
)

__all__ = [
    "CAMERA_SLIDE_S",
    "CAMERA_WINDOW_S",
    "LANDED_SCHEMA",
    "ROAD_SLIDE_S",
    "ROAD_STATE_SCHEMA",
    "ROAD_WINDOW_S",
    "SERIES_STORE_SCHEMA",
    "TIMESTAMP_TEXT",
    "append_series",
    "camera_series_stream",
    "camera_windows_stream",
    "clean_stream",
    "land_stream",
    "quarantine_stream",
    "final_windows",
    "read_event_windows",
    "read_hits",
    "read_landed",
    "read_series_log",
    "road_state_event_time_stream",
    "road_state_stream",
    "run_to_completion",
    "watch_stream",
    "with_arrival_day",
]
