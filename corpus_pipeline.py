"""From raw documents to an encoded training mix.

Each stage takes what the one before kept, and writes a table that the next one reads. A lost
executor therefore costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.host_quality import judge_documents
from roadflow.llm.mixing import mix_sources
from roadflow.llm.near_dedup import near_duplicates
from roadflow.llm.personal_data import find_personal_data, labelled_windows, masked, train_tagger
from roadflow.llm.pieces import encode_pieces, piece_model
from roadflow.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *COLUMNS, *(F.isnull(c) for c in COLUMNS))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, a number that only equal rows share. Ids alone don't tell rows apart if they are null or repeat.

    The number is a 64-bit hash. Among billions of rows, some that differ have the same one; a second hash
    finds these few, and they get numbers of their own.
    """
    rows = docs.select(*COLUMNS).withColumn("row", row_hash(0)).withColumn("other", row_hash(1))
    shared = rows.groupBy("row").agg(F.min("other").alias("least"), F.max("other").alias("most")).where("least != most").select("row")
    # For n rows, about n * n / 2**65 hashes are shared: a few hundred for 100 billion.
    clashes = rows.select("row", "other").join(F.broadcast(shared), "row").groupBy("row").agg(F.sort_array(F.collect_set("other")).alias("others"))
    place = F.coalesce(F.array_position("others", F.col("other")) - 1, F.lit(0))
    return rows.join(F.broadcast(clashes), "row", "left").select(*COLUMNS, F.col("row").bitwiseXOR(place).alias("row"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return judge_documents(docs.select(*COLUMNS)).where("quality.kept").select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the lowest id; of equal rows, keep one."""
    rows = with_row_key(docs)
    groups = near_duplicates(rows, key="row").select(F.col("doc_id").alias("row"), "component_id")
    lowest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(lowest.alias("lowest")).select("lowest.row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    found = find_personal_data(docs, train_tagger(labelled_windows(docs)))
    clean = found.withColumn("text", masked("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it; rows may repeat."""
    rows = with_row_key(docs)
    # Equal rows are sampled one by one; one of them then stands for the copies of all.
    taken = mix_sources(rows, key="row").where("copies > 0").groupBy(F.col("doc_id").alias("row")).agg(F.sum("copies").alias("copies"))
    return rows.dropDuplicates(["row"]).join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids, with their next best segmentations."""
    return encode_pieces(docs, piece_model()).select("doc_id", "source", "encoding.*")


STAGES = [("quality", quality), ("near_dedup", near_dedup), ("personal_data", personal_data), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their results lie in a new folder under the shared one."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
