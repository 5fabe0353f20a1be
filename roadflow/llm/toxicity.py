"""Toxicity scores by logistic regression over hashed word n-grams.

FTRL-proximal learns with a rate of its own for each feature, and its L1 penalty leaves most
weights at exactly zero. What remains is a short list that every task gets a copy of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.samples import sampled_keys
from roadflow.llm.words import hashed_words, mixed, slices, text_of_positions

BITS = 20
# Labelled documents that the weights are fitted on at most.
TRAIN_DOCUMENTS = 12_000
EPOCHS = 4

_SECOND, _SKIPPED = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, with the offsets of each text's.

    Features are words, pairs of neighbours, and pairs with one word between, A-Z in lower case.
    """
    words, offsets = hashed_words(texts, lower=True)
    owner = text_of_positions(offsets).astype(np.uint64)
    keys = []
    for gap, factor in ((0, None), (1, _SECOND), (2, _SKIPPED)):
        first, last = words[: len(words) - gap], words[gap:]
        same = owner[: len(words) - gap] == owner[gap:]
        number = mixed(first if factor is None else first * factor + last)[same] >> np.uint64(64 - BITS)
        keys.append((owner[gap:][same] << np.uint64(BITS)) | number)
    keys = np.unique(np.concatenate(keys))
    counts = np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=len(texts))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.concatenate(([0], np.cumsum(counts)))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> np.ndarray:
    """Weights of all features, the bias last. One update per example, several times over."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        part = z[at]
        return np.where(np.abs(part) <= l1, 0.0, -(part - np.sign(part) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(EPOCHS):
        for example, label in zip(examples, labels):
            at = np.append(example, 1 << BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> np.ndarray:
    """Fit on rows with a text and a 0/1 label; their number must be bounded, as one task sees them all.

    Texts become feature numbers where they lie. Only weights other than zero reach the
    driver. Without rows, all weights are zero and every score is a half.
    """

    def numbers(texts: pd.Series) -> pd.Series:
        out = []
        for part in slices(texts):
            found, ends = features(part)
            out += [found[a:b].astype(np.int32) for a, b in zip(ends[:-1], ends[1:])]
        return pd.Series(out, dtype=object)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"numbers": [], "label": []})])
        w = fit_ftrl(rows["numbers"].to_list(), rows["label"].to_numpy())
        at = np.flatnonzero(w)
        yield pd.DataFrame({"feature": at, "weight": w[at]})

    numbers.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    rows = labelled.select(key, F.pandas_udf(numbers, "array<int>")(F.col(text)).alias("numbers"), F.col(label).cast("int").alias("label"))
    in_order = rows.repartition(1).sortWithinPartitions(F.xxhash64(key), key).select("numbers", "label")
    out = np.zeros((1 << BITS) + 1, np.float32)
    for row in in_order.mapInPandas(fit, "feature long, weight float").collect():
        out[row.feature] = row.weight
    return out


def with_toxicity(df: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic. Null and empty texts get that of the bias alone."""
    at = np.flatnonzero(weights).astype(np.int32)
    values = weights[at]

    def score(texts: pd.Series) -> pd.Series:
        dense = np.zeros((1 << BITS) + 1, np.float32)
        dense[at] = values
        out = []
        for part in slices(texts):
            found, ends = features(part)
            sums = np.concatenate(([0.0], np.cumsum(dense[found], dtype=np.float64)))
            out.append(1 / (1 + np.exp(-np.clip(sums[ends[1:]] - sums[ends[:-1]] + dense[-1], -30, 30))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    score.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return df.withColumn(into, F.pandas_udf(score, "double")(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Every fifth of the labels, by the id's checksum, is held out of the fit."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = labels.join(F.broadcast(sampled_keys(labels, "doc_id", TRAIN_DOCUMENTS)), "doc_id")
    weights = fit_toxicity(documents.join(F.broadcast(chosen), "doc_id"))
    return with_toxicity(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
