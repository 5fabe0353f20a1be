"""Bounded samples of rows, for models that are fitted on labelled text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_keys(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` distinct keys, the same ones on every run: those with the lowest hashes.

    Only the key column is read. The result is small enough to broadcast, as ``most`` bounds it.
    """
    return df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(most)
