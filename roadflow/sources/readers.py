"""Table and feed readers.

Every reader applies a declared schema instead of inferring one, so a partition
value such as ``time=202403051800`` stays text and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.sources.schemas import (
    CAMERA_LINKS_SCHEMA,
    FEED_SCHEMA,
    JOB_RUNS_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    PASSAGE_TABLE_SCHEMA,
    SPEED_MINUTES_SCHEMA,
    WATCH_LIST_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_passage_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored passage table (a Parquet file or a folder partitioned by ``time``)."""
    return spark.read.schema(PASSAGE_TABLE_SCHEMA).parquet(path)


def read_passage_text(spark: SparkSession, path: str) -> DataFrame:
    """A passage table kept as tab-separated text under ``time=`` folders.

    Empty fields stay empty texts, and a speed that is no plain integer is null.
    """
    from roadflow.operators.ingest import passages_by_declared_schema

    lines = spark.read.schema("line string, time string").option("lineSep", "\n").text(path)
    return passages_by_declared_schema(lines, time_col="time")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A raw feed (passages or camera events) as a batch."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream of Parquet files with the declared feed schema.

    ``path`` may name a folder of feed files or one file; for a single file its
    folder is watched with a file-name filter, so files added later with the
    same name pattern are not picked up by accident.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if file_system.exists(hadoop_path) and file_system.getFileStatus(hadoop_path).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A feed from Kafka topics as a stream with the feed's columns.

    ``topics`` is a comma-separated list; the record value is the line, the
    record's partition, offset and key are kept, and Kafka's timestamp becomes
    ``arrival_ts``. ``group_id`` pins the consumer group. Needs the Spark Kafka
    connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("feed_offset"),
        F.col("partition").alias("feed_partition"),
        F.col("key").cast("string").alias("feed_key"),
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_speed_minutes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPEED_MINUTES_SCHEMA).parquet(path)


def read_series(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Minute samples, optionally limited to ``start <= minute <= end`` (pushed to the scan)."""
    df = read_speed_minutes(spark, path)
    if start is not None:
        df = df.where(F.col("minute") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("minute") <= F.lit(end).cast("timestamp"))
    return df


def read_camera_links(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CAMERA_LINKS_SCHEMA).parquet(path)


def read_watch_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCH_LIST_SCHEMA).parquet(path)


def read_watch_list_jdbc(
    spark: SparkSession, url: str, table: str | None = None, properties: dict | None = None, query: str | None = None
) -> DataFrame:
    """The watch list from a relational database, projected to its columns.

    Give ``table``, or ``query`` for an ad-hoc statement. A source without
    ``listed_at`` is read as listed before all data.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    df = reader.load()
    cols = {c.lower(): c for c in df.columns}
    listed = F.col(cols["listed_at"]).cast("timestamp") if "listed_at" in cols else F.lit(None).cast("timestamp")
    return df.select(F.col(cols["car"]).cast("string").alias("car"), listed.alias("listed_at"))


def read_model_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(path)


def read_job_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JOB_RUNS_SCHEMA).parquet(path)

