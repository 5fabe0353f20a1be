"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix. Along an
order of the source's documents these expectations are summed up; one offset per source is
added, and a document is taken once for each whole number that its stretch crosses. The
taken size therefore stays close to the target, and no document is taken more often than
its expectation rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.session import materialize

# A source's documents are counted in cells of like size and equal hash, so that even a
# source with most of the rows is ordered by many tasks.
CELLS = 1024
MOST_COPIES = 3
# Expectations are whole multiples of 2**-24, so that sums are exact in any order.
UNIT = 1 << 24

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, steps: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``steps``, repeating, over sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % steps + 1).cast("double"))


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the sum of all sizes by weight. None exceeds ``most_copies`` times its
    source's size; what is cut off goes to the others by weight. Seen as filling vessels to
    a common level, a source is full if everything needed to reach its own brim is at hand.
    Works on one row per source, not on documents.
    """
    everything = Window.partitionBy()
    brim = F.col("source_size") * float(most_copies)
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    full = (
        F.coalesce(F.sum("brim").over(before), F.lit(0.0))
        + F.col("level") * (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ) <= F.sum(F.col("source_size").cast("double")).over(everything)
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.sum(F.when(F.col("full"), F.col("brim")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return (
        sources.withColumn("brim", brim)
        .withColumn("level", F.col("brim") / F.col("weight"))
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("brim")).otherwise(F.try_divide(left * F.col("weight"), open_weight)))
        .drop("brim", "level", "full")
    )


def sampled_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to rows of (doc_id, source, size) their source's size, target and ``copies`` in the mix.

    Documents are ordered by size class, hash and id, so that the sample has its share of
    long and short ones. The order within a cell comes from sorting that cell alone, and
    cells are placed behind one another by their counts. Repeated rows count one by one.
    """
    size_class = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    order = F.xxhash64("doc_id", F.lit(seed))
    keyed = sizes.withColumn("size_class", size_class).withColumn("cell", F.pmod(order, F.lit(CELLS)).cast("int"))
    per_cell = keyed.groupBy("source", "size_class", "cell").agg(F.count(F.lit(1)).alias("n"))
    behind = Window.partitionBy("source").orderBy("size_class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    places = per_cell.withColumn("first", F.coalesce(F.sum("n").over(behind), F.lit(0))).drop("n")
    share = F.coalesce(F.round(F.try_divide("target", "source_size") * UNIT), F.lit(0)).cast("long")
    places = places.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        "p.source", "size_class", "cell", "first", "source_size", "target", share.alias("share")
    )
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(UNIT))
    within = F.row_number().over(Window.partitionBy("source", "size_class", "cell").orderBy(order, "doc_id"))
    upto = (F.col("first") + F.col("within")) * F.col("share") + offset
    same_cell = F.col("k.source").eqNullSafe(F.col("p.source")) & (F.col("k.size_class") == F.col("p.size_class")) & (F.col("k.cell") == F.col("p.cell"))
    return (
        keyed.withColumn("within", within)
        .alias("k")
        .join(places.alias("p"), same_cell)
        .select("doc_id", "k.source", "size", "first", "within", "share", "source_size", "target")
        .withColumn("copies", F.shiftright(upto, 24) - F.shiftright(upto - F.col("share"), 24))
        .drop("first", "within", "share")
    )


def mix_sources(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target and copies.

    Sizes are word counts of whole texts. Null is a source of its own; a source without
    words has target and copies 0. An empty table gives an empty result.
    """
    sizes = materialize(df.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")))
    sources = cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    return sampled_copies(sizes, source_targets(sources), seed)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources at weights 1, 2, 3, ... takes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(documents)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
