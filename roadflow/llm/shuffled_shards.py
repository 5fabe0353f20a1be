"""A reproducible shuffle into shards, in which every row's place can be computed.

Rows are numbered in order of a key. A Feistel network permutes the numbers: it mixes one half of
a number's bits into the other, which can be undone whatever the mixing does. Its range is a power
of four, so numbers that leave the table's range are permuted again until they come back into it
(cycle walking). The permuted number gives the shard and the slot in it, and the way back from shard and
slot to the row's number is as short.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.words import mixed
from roadflow.session import materialize

SHARDS = 40
ROUNDS = 6
# What a stored row takes besides its text.
ROW_BYTES = 16

# monotonically_increasing_id holds the number of the partition above these bits.
_WITHIN_BITS = 33


def _network(values: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = values >> bits, values & mask
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(1 << 31))
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ (mixed(left ^ key) & mask), left
        else:
            left, right = right, left ^ (mixed(right ^ key) & mask)
    return (left << bits) | right


def permuted(numbers: np.ndarray, count: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The permutation of 0 to ``count`` - 1 that belongs to ``seed``, or its inverse, at ``numbers``."""
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    out = _network(numbers.astype(np.uint64), half, seed, back)
    outside = np.flatnonzero(out >= count)
    while len(outside):
        out[outside] = _network(out[outside], half, seed, back)
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def places(numbers: np.ndarray, count: int, shards: int = SHARDS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of rows, given their numbers in a table of ``count`` rows."""
    at = permuted(numbers, count, seed)
    return at % shards, at // shards


def row_numbers(shard: np.ndarray, slot: np.ndarray, count: int, shards: int = SHARDS, seed: int = 0) -> np.ndarray:
    """The numbers of the rows at given places, to look one up without a search."""
    return permuted(slot * shards + shard, count, seed, back=True)


def numbered(df: DataFrame, order: list[str], into: str = "row_number") -> DataFrame:
    """Add each row's number in the order of the columns ``order``, from 0, whatever files and tasks held the rows.

    Rows that are equal in ``order`` are numbered in any way among themselves. They may be many:
    ranges are cut by each row's place in the input too, so that no task gets all of them.
    """
    clash = [f"_{name}" for name in ("place", "at", "part", "before")]
    place, at, part, before = clash
    keys = [F.col(c).asc_nulls_first() for c in order]
    ordered = df.withColumn(place, F.monotonically_increasing_id()).repartitionByRange(*keys, place).sortWithinPartitions(*keys, place)
    fixed = materialize(ordered.withColumn(at, F.monotonically_increasing_id()).drop(place)).withColumn(part, F.shiftright(at, _WITHIN_BITS))
    # One row for each partition, so the window and the broadcast stay small.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = fixed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    within = F.col(at).bitwiseAND(F.lit((1 << _WITHIN_BITS) - 1))
    return fixed.join(F.broadcast(firsts), part).withColumn(into, F.col(before) + within).drop(part, at, before)


def shuffled_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to the rows of ``df``; columns of these names are replaced.

    Shards' row counts differ by one at most, and slots run from 0 without gaps. The result depends on
    the rows, ``order``, ``shards`` and ``seed`` alone. Rows equal in ``order`` may change places with one another.
    An empty table gives no rows.
    """
    rows = numbered(df.drop("row_number", "shard", "slot"), order)
    count = rows.count()

    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = places(numbers.to_numpy(), count, shards, seed)
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    place.__annotations__ = {"numbers": pd.Series, "return": pd.DataFrame}
    return rows.withColumn("_at", F.pandas_udf(place, "shard int, slot long")("row_number")).select(*rows.columns, "_at.shard", "_at.slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``shuffled_shards`` into one folder for each shard, in order of their slots.

    A large shard is cut into several files; in order of their names they hold consecutive slots.
    """
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot in a shuffle over 40 shards, with its size and checksum.

    Documents are numbered by id; repeated ids by checksum and size.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffled_shards(documents, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
