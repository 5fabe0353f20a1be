"""Writers for partitioned Parquet tables.

Plain Parquet has no MERGE, so keyed upserts replace whole partitions: the rows
of the partitions a change touches are read, rows with a replaced key dropped,
the new rows added, and only those partitions overwritten (dynamic partition
overwrite). Every writer is idempotent, so a retried batch or a rerun leaves the
table as one run would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.operators.ingest import passages_by_declared_schema
from roadflow.session import materialize

# At most this many files are written into one landing-minute partition.
MAX_FILES_PER_MINUTE = 6
# Rows per compacted file before a minute is spread over another writer.
ROWS_PER_FILE = 2_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; one that no job has written yet has no rows."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others survive. An empty ``df`` changes nothing."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def upsert_by_key(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    schema: StructType,
) -> None:
    """Merge ``new`` into the table at ``path``: a new row replaces the stored row with its key.

    Only the partitions holding new rows are rewritten. Rows are matched on
    ``keys``; ``partition_col`` must be a function of the keys.
    """
    cols = [f.name for f in schema.fields]
    new = new.select(*cols)
    if path_exists(spark, path):
        # Used for its partitions, its keys and its rows, and computed once.
        new = materialize(new)
        stored = spark.read.schema(schema).parquet(path)
        touched = new.select(partition_col).distinct()
        kept = stored.join(touched, partition_col, "left_semi").join(
            new.select(*keys), list(keys), "left_anti"
        )
        # The merge reads the partitions it replaces, so it is cut from its input
        # before the overwrite deletes them.
        merged = materialize(kept.unionByName(new))
    else:
        merged = new
    # Rebalancing on the partition column keeps each partition in few files;
    # adaptive execution splits a large partition over several writers.
    replace_partitions(merged.hint("rebalance", partition_col), path, [partition_col])


def append_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own ``batch_id`` partition; a replayed batch replaces itself."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"], fmt)


def compact_minute(
    spark: SparkSession, landed: DataFrame, table_path: str, key: str, max_files: int = MAX_FILES_PER_MINUTE
) -> None:
    """Replace minute ``key`` of the passage table with the lines landed in it.

    ``landed`` holds the landing table's rows (``time``, ``line``, ...). The minute
    is written in at most ``max_files`` files without a shuffle; nothing is sorted
    or removed, and an empty minute leaves the table unchanged.
    """
    minute = landed.where(F.col("time") == F.lit(key))
    rows = passages_by_declared_schema(minute, time_col="time")
    replace_partitions(rows.coalesce(max_files), table_path, ["time"])


def compact_minutes(
    landed: DataFrame,
    table_path: str,
    max_files: int = MAX_FILES_PER_MINUTE,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact every landed minute at once, at most ``max_files`` files per minute.

    Each minute gets as many writer slots as its row count needs (one file per
    ``rows_per_file`` rows, at most ``max_files``), and rows are hash-spread over
    (minute, slot): a busy minute is written by several tasks, a quiet one by
    one, and no minute gets more files than it has slots.
    """
    sizes = (
        landed.groupBy("time").agg(
            F.least(F.lit(max_files), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_slots")
        )
    )
    rows = landed.join(sizes, "time").withColumn(
        "_slot", F.pmod(F.xxhash64("feed_partition", "feed_offset"), F.col("_slots"))
    )
    passages = passages_by_declared_schema(rows, time_col="time", keep=["_slot"])
    replace_partitions(passages.repartition("time", "_slot").drop("_slot"), table_path, ["time"])


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: str | Sequence[str],
    fmt: str = "parquet",
    options: dict | None = None,
    discover: bool = True,
) -> None:
    """Create a catalog table over ``path`` and register every partition found there.

    Repeating it adds nothing: the table is created once and partition discovery
    only adds folders not yet known. Without ``discover``, no folder is listed and
    partitions are left to ``add_partition``.
    """
    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = ", ".join(f"`{c}`" for c in parts)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' \"{v}\"" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{opts} PARTITIONED BY ({by}) LOCATION '{path}'")
    if discover:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def add_partition(spark: SparkSession, name: str, spec: dict[str, str]) -> None:
    """Register one partition of catalog table ``name``; registering it again adds nothing."""
    values = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({values})")


def table_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Partitions registered for catalog table ``name`` as (partition) text."""
    return spark.sql(f"SHOW PARTITIONS {name}")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table; each task writes its partition in batches.

    Errors propagate, so a failed write fails the batch that issued it.
    """
    df.write.jdbc(url, table, mode="append", properties=properties or {})
