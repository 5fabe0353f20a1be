"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) can reach, as (node, component).

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Each step is an aggregate and a
    join, and its result is written to the shared checkpoint folder, so lost executors
    cost one step at most. Nodes without a link to another don't appear. Links may be many,
    whatever Spark expects of the tasks that found them, so no side of a join is broadcast.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = seen
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = near.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest.hint("merge"), "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = materialize(small.select("x.*").where("a != b").distinct())
