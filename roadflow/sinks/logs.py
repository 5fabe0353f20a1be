"""Append-only tables: writers add rows with a version, readers merge them, and partitions are folded into few files.

A micro-batch that is replayed after a failure appends its rows again, with the same version. Readers
therefore take one row for each key and version, and an append never has to look at what is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.session import materialize
from roadflow.sinks.tables import replace_partitions

# Files that the newest partition may hold before it is folded.
MOST_FILES = 64


def append_rows(rows: DataFrame, path: str, partition: str) -> None:
    """Add rows to a log, in few files for each partition."""
    rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def newest_rows(log: DataFrame, keys: list[str], version: str = "version") -> DataFrame:
    """One row for each key, that with the highest version."""
    rest = [c for c in log.columns if c not in keys]
    # A folded partition is one file, read by one task. Most of its keys occur once, so merging waits until all tasks share the rows.
    return log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*rest), version).alias("_newest")).select(*keys, "_newest.*")


def _listed(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.listStatus(hadoop_path) if system.exists(hadoop_path) else []


class Folding:
    """Keeps the partitions of one log in few files while a stream writes it.

    Once a later partition exists, a partition is rewritten as one that needs no merging; the newest is rewritten
    whenever it exceeds ``most_files``. So the number of files follows the number of partitions, not of batches.
    Partition names must sort by time. ``fold`` turns the stored rows of some partitions, and the number of the running
    batch, into the rows to keep.
    """

    def __init__(self, path: str, partition: str, schema: StructType, fold: Callable[[DataFrame, int], DataFrame], most_files: int = MOST_FILES) -> None:
        self.path, self.partition, self.schema, self.fold, self.most_files = path, partition, schema, fold, most_files
        self.unfolded: set[str] | None = None

    def after(self, spark: SparkSession, written: Iterable[str] | None, batch_id: int) -> None:
        """Fold what is due after batch ``batch_id`` wrote the partitions ``written``; None: any partitions."""
        if self.unfolded is None or written is None:  # a run that stopped may have left some
            names = [status.getPath().getName() for status in _listed(spark, self.path)]
            self.unfolded = {name.split("=", 1)[1] for name in names if name.startswith(f"{self.partition}=")}
        files = {name: len(_listed(spark, f"{self.path}/{self.partition}={name}")) for name in self.unfolded | set(written or ())}
        newest = max((name for name, n in files.items() if n), default=None)
        if newest is None:
            return
        due = [name for name, n in sorted(files.items()) if n > (self.most_files if name == newest else 1)]
        if due:
            stored = spark.read.schema(self.schema).option("basePath", self.path).parquet(*(f"{self.path}/{self.partition}={name}" for name in due))
            # Cut from the files that are about to be replaced.
            rows = materialize(self.fold(stored, batch_id))
            replace_partitions(rows.repartition(self.partition), self.path, [self.partition])
        self.unfolded = {newest}
