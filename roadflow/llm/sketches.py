"""Document fingerprints: the smallest hashes of a text's shingles.

The ``k`` smallest hashes of a set are a uniform sample of it. Two such samples give the
sample of the union, so sketches of parts merge without the texts, and tell how alike two
texts are, how much of one is in the other, and how many distinct shingles there are.

A shingle is a run of five words (of the whole text, if that has fewer). Everything is
made of SQL functions, so texts stay inside Spark's own operators.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Documents that one task orders at a time to find each one's successor.
BLOCK_ROWS = 2048
# Their starts are part of the plan, so their number is bounded; beyond it, ranges grow and are sorted on disk.
MOST_BLOCKS = 1 << 15

_BLANKS = "\t\n\x0b\x0c\r"


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending; none if it has no words."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _BLANKS, " " * len(_BLANKS)), " "), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(SHINGLE_WORDS))))

    # The word hashes are bound to a variable, so that they are made once per text.
    found = F.get(F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(F.array().cast("array<bigint>"))), F.lit(0))
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merged_sketch(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both (0 to 1); 1 for two texts without words."""
    union = merged_sketch(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    highest = (F.element_at(a, k).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / highest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1); 1 if the first has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merged_sketch(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def key_block(df: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> Column:
    """The number of the key range that a row is in; each range has about ``block_rows`` rows, whatever gaps keys have.

    Tables too large for ``MOST_BLOCKS`` such ranges have that many larger ones.
    """
    blocks = min(MOST_BLOCKS, -(-df.where(F.col(key).isNotNull()).count() // block_rows))
    if blocks < 2:
        return F.lit(0)
    cuts = df.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0]
    starts = F.lit(np.unique(np.array(cuts, np.int64)))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(blocks.bit_length()))))
    # A binary search for the number of starts that aren't above the key.
    return F.reduce(steps, F.lit(0), lambda at, step: at + F.when(F.get(starts, at + step - 1) <= F.col(key), step).otherwise(0))


def with_next(df: DataFrame, key: str, value: str, into: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of ``key``, ``value`` and, as ``into``, the value at the next higher key; after the last comes the first.

    Keys are cut into ranges with like numbers of rows. Each range is ordered on its own, and
    its last row gets the first row of the next range. Keys must be whole numbers; of repeated
    keys, any order among them may result. Rows with a null key follow nothing and get null.
    """
    without_key = df.where(F.col(key).isNull()).select(key, value, F.lit(None).cast(df.schema[value].dataType).alias(into))
    df = df.where(F.col(key).isNotNull())
    block = key_block(df, key, block_rows)
    ranges = df.select(key).groupBy(block.alias("block")).agg(F.min(key).alias("first"))
    in_order = Window.orderBy("block")
    follows = F.coalesce(F.lead("first").over(in_order), F.min("first").over(Window.partitionBy()))
    wanted = ranges.select("block", follows.alias("head_key"))
    heads = wanted.join(df.select(F.col(key).alias("head_key"), F.col(value).alias("head")), "head_key")
    heads = heads.groupBy("block").agg(F.first("head").alias("head"))
    ordered = Window.partitionBy("block").orderBy(key)
    return (
        df.select(key, value)
        .withColumn("block", block)
        .withColumn("next", F.lead(value).over(ordered))
        .withColumn("is_last", F.lead(key).over(ordered).isNull())
        .join(heads, "block")
        .select(key, value, F.when(F.col("is_last"), F.col("head")).otherwise(F.col("next")).alias(into))
        .unionAll(without_key)
    )


def compare_versions(df: DataFrame, key: str, text: str, edited: str, following: str) -> DataFrame:
    """Fingerprints of each text and its edited version, and how alike they and the following text are."""
    own, other, after = F.col("own"), F.col("other"), F.col("after")
    return df.select(
        key,
        F.length(F.coalesce(text, F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce(edited, F.lit("")), 256).alias("edited_sha256"),
        sketch(F.col(text)).alias("own"),
        sketch(F.col(edited)).alias("other"),
        sketch(F.col(following)).alias("after"),
    ).select(
        key,
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"),
        resemblance(own, other).alias("near_edited"),
        resemblance(own, after).alias("near_next"),
        distinct_shingles(own).alias("n_shingles"),
    )
