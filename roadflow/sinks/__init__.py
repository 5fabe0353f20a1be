"""Table writers and maintenance: partition overwrites, keyed upserts, compaction, catalog."""

from roadflow.sinks.tables import (
    append_batch,
    add_partition,
    append_jdbc,
    compact_minute,
    compact_minutes,
    path_exists,
    register_table,
    replace_partitions,
    table_partitions,
    upsert_by_key,
)

__all__ = [
    "append_batch",
    "add_partition",
    "append_jdbc",
    "compact_minute",
    "compact_minutes",
    "path_exists",
    "register_table",
    "replace_partitions",
    "table_partitions",
    "upsert_by_key",
]
