"""Readers for the stored tables and the raw feeds, batch and streaming."""

from roadflow.sources.schemas import (
    CAMERA_LINKS_SCHEMA,
    FEED_SCHEMA,
    HITS_SCHEMA,
    JOB_RUNS_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    PASSAGE_COLUMNS,
    PASSAGE_TABLE_SCHEMA,
    QUARANTINE_SCHEMA,
    SPEED_MINUTES_SCHEMA,
    WATCH_LIST_SCHEMA,
)
from roadflow.sources.readers import (
    read_camera_links,
    read_feed,
    read_feed_stream,
    read_job_runs,
    read_kafka_stream,
    read_model_registry,
    read_passage_table,
    read_passage_text,
    read_series,
    read_speed_minutes,
    read_table,
    read_watch_list,
    read_watch_list_jdbc,
    table_path,
)

__all__ = [
    "CAMERA_LINKS_SCHEMA",
    "FEED_SCHEMA",
    "HITS_SCHEMA",
    "JOB_RUNS_SCHEMA",
    "MODEL_REGISTRY_SCHEMA",
    "PASSAGE_COLUMNS",
    "PASSAGE_TABLE_SCHEMA",
    "QUARANTINE_SCHEMA",
    "SPEED_MINUTES_SCHEMA",
    "WATCH_LIST_SCHEMA",
    "read_camera_links",
    "read_feed",
    "read_feed_stream",
    "read_job_runs",
    "read_kafka_stream",
    "read_model_registry",
    "read_passage_table",
    "read_passage_text",
    "read_series",
    "read_speed_minutes",
    "read_table",
    "read_watch_list",
    "read_watch_list_jdbc",
    "table_path",
]
