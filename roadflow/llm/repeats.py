"""Passages of 50 words or more that the corpus holds more than once, by a sparse suffix array.

Of all suffixes of a text, only those at minimiser positions are retained: where the hash of
the next 20 words is the lowest among 31 in a row. Every 50-word window has such a position,
and equal windows have it at the same place. Suffixes that begin with the same 20 words are
neighbours in suffix order. Where there are any, the match is extended to the left and right:
all 50-word windows around the position are held against those of the other texts, and
windows that lie side by side join into passages.

The extension compares whole windows by hash, not pairs of neighbours. So each text finds its
longest match, whichever text it is with, and a passage that a third of all texts share costs
one row per text and window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import hashed_words, slices, word_windows
from roadflow.session import run_folder

PASSAGE_WORDS = 50
KEY_WORDS = 20
SPREAD = PASSAGE_WORDS - KEY_WORDS + 1

PASSAGES = "array<struct<start:int,end:int,later:boolean>>"


def _suffixes(texts: pd.Series) -> pd.DataFrame:
    """Positions and 20-word keys of each text's retained suffixes."""
    rows = []
    for part in slices(texts):
        words, offsets = hashed_words(part)
        for start, end in zip(offsets[:-1], offsets[1:]):
            keys = word_windows(words[start:end], KEY_WORDS)
            at = np.zeros(0, np.int64)
            if end - start >= PASSAGE_WORDS:
                lowest = sliding_window_view(keys, SPREAD).argmin(1)
                at = np.unique(lowest + np.arange(len(lowest)))
            rows.append((at.astype(np.int32), keys[at].view(np.int64)))
    return pd.DataFrame(rows, columns=["at", "key"])


def _windows(texts: pd.Series, positions: pd.Series) -> pd.DataFrame:
    """Starts and hashes of all 50-word windows that hold the 20 words at one of the positions."""
    rows = []
    for text, at in zip(texts, positions):
        words, _ = hashed_words([text or ""])
        hashes = word_windows(words, PASSAGE_WORDS)
        near = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(near, np.maximum(at - SPREAD + 1, 0), 1)
        np.add.at(near, np.minimum(at + 1, len(hashes)), -1)
        starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
        rows.append((starts.astype(np.int32), hashes[starts].view(np.int64)))
    return pd.DataFrame(rows, columns=["start", "hash"])


def _joined(starts: pd.Series, later: pd.Series) -> pd.Series:
    """Passages from the starts of repeated windows; cut where windows change between first and later copies."""
    out = []
    for at, again in zip(starts, later):
        order = np.argsort(at)
        at, again = np.asarray(at)[order], np.asarray(again, bool)[order]
        cuts = np.flatnonzero((np.diff(at) > 1) | (again[1:] != again[:-1])) + 1
        firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(at)])) - 1
        out.append([{"start": int(at[a]), "end": int(at[b]) + PASSAGE_WORDS, "later": bool(again[a])} for a, b in zip(firsts, lasts)])
    return pd.Series(out, dtype=object)


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text with a repeated passage: the key, and ``passages`` (start, end, later).

    Start and end count words, end exclusive. ``later`` is true where the same words stand
    in a text with a lower key; removing those leaves them in one text. Texts below 50 words,
    empty and null texts have no passages. Keys must be unique whole numbers.
    """
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    folder = run_folder(df.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Rows that are read twice lie in a compressed table, which takes a third of a checkpoint's room."""
        rows.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    suffixes = F.pandas_udf(_suffixes, "at array<int>, key array<long>")("text")
    retained = texts.select("id", suffixes.alias("s")).select("id", F.inline(F.arrays_zip("s.at", "s.key")).alias("at", "key"))
    retained = stored(retained, "suffixes")
    neighbours = retained.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    places = retained.join(neighbours, "key").groupBy("id").agg(F.collect_list("at").alias("places"))

    windows = F.pandas_udf(_windows, "start array<int>, hash array<long>")("text", "places")
    around = texts.join(places, "id").select("id", windows.alias("w"))
    around = stored(around.select("id", F.inline(F.arrays_zip("w.start", "w.hash")).alias("start", "hash")), "windows")
    repeated = around.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1").select("hash", "first")
    later = F.col("id") != F.col("first")
    found = around.join(repeated, "hash").groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list(later).alias("later"))
    return found.select(F.col("id").alias(key), F.pandas_udf(_joined, PASSAGES)("starts", "later").alias("passages"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's passages that other documents, or the document itself, hold as well."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"), "passages")
