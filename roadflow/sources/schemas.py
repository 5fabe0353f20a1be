"""Declared schemas. Ids stay text because leading zeros matter."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Positional fields of a passage line, in line order.
PASSAGE_COLUMNS = ["day", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]

# Raw feed as delivered by the message bus: offset, partition, key, payload, arrival time.
FEED_SCHEMA = StructType(
    [
        StructField("feed_offset", LongType()),
        StructField("feed_partition", IntegerType()),
        StructField("feed_key", StringType()),
        StructField("line", StringType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

# The stored passage table, partitioned by the landing minute ``time``.
PASSAGE_TABLE_SCHEMA = StructType(
    [StructField(c, IntegerType() if c == "speed" else StringType()) for c in PASSAGE_COLUMNS]
    + [StructField("time", StringType())]
)

SPEED_MINUTES_SCHEMA = StructType(
    [
        StructField("camera_id", StringType()),
        StructField("minute", TimestampType()),
        StructField("speed_sum", LongType()),
        StructField("vehicle_count", LongType()),
    ]
)

CAMERA_LINKS_SCHEMA = StructType(
    [
        StructField("target_id", StringType()),
        StructField("pos", IntegerType()),
        StructField("camera_id", StringType()),
    ]
)

WATCH_LIST_SCHEMA = StructType([StructField("car", StringType()), StructField("listed_at", TimestampType())])

MODEL_REGISTRY_SCHEMA = StructType(
    [
        StructField("target_id", StringType()),
        StructField("trained_at", TimestampType()),
        StructField("accuracy", DoubleType()),
        StructField("path", StringType()),
        StructField("camera_order", ArrayType(StringType())),
    ]
)

JOB_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job_name", StringType()),
        StructField("run_time", StringType()),
    ]
)

# Rejected feed lines with the reason of their first failed check.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("feed_partition", IntegerType()),
        StructField("feed_offset", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("line", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

# Watch-list hits: the feed record, its eight fields as text and the finding batch.
HITS_SCHEMA = StructType(
    [
        StructField("feed_partition", IntegerType()),
        StructField("feed_offset", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in PASSAGE_COLUMNS]
    + [StructField("batch_id", LongType())]
)
