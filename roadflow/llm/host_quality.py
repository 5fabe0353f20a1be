"""Quality rules judged per document and per host.

Each document is held against a few rules. A host's share of failing documents is then
shrunk towards what is usual among hosts, with a beta prior fitted to all hosts, so that
a host with three documents isn't condemned for one of them. Hosts that mostly fail lose
all their documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import WHITE_SPACE, hashed_words, slices, text_of_positions, totals, word_windows
from roadflow.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
# A host is dropped when more than this share of its documents is expected to fail one rule.
MOST_FAILURES = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in a window of eight words that the text has twice or more."""
    words, offsets = hashed_words(texts)
    repeated = np.zeros(len(words) + REPEAT_WORDS, np.int64)
    windows = word_windows(words, REPEAT_WORDS)
    if len(windows):
        owner = text_of_positions(offsets)
        whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WORDS - 1 :])
        key = windows[whole] ^ (owner[whole].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(key), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        begins = whole[twice]
        repeated[begins] += 1
        repeated[begins + REPEAT_WORDS] -= 1
    return np.diff(offsets), totals(np.cumsum(repeated)[: len(words)] > 0, offsets)


def _measured(texts: list[str]) -> np.ndarray:
    n_words, n_repeat = _repeated_words(texts)
    rows = []
    for text in texts:
        raw = text.encode("utf-8", "replace")
        lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
        blanks = len(raw) - len(raw.translate(None, WHITE_SPACE))
        rows.append((len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
    return np.column_stack([n_words, np.array(rows, np.int64).reshape(-1, 3), n_repeat])


def _measures(texts: pd.Series) -> pd.DataFrame:
    parts = [_measured(part) for part in slices(texts)]
    return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)), np.int64), columns=list(MEASURES))


def text_measures(text: str) -> Column:
    """Words, characters in words, symbols, repeated lines and repeated words of each whole text."""
    return F.pandas_udf(_measures, ", ".join(f"{name} long" for name in MEASURES))(F.col(text))


def failed_rules(m: Column) -> dict[str, Column]:
    """The rules, over a struct of measures: true where a document fails."""
    return {
        "short": m.n_words < 20,
        "repetitive": 100 * m.n_repeat_words > 30 * m.n_words,
        "symbols": 10 * m.n_symbols > m.n_words,
        "lines": 2 * m.n_dup_lines * REPEAT_WORDS > m.n_words,
    }


def host_verdicts(df: DataFrame, host: str, measures: str) -> DataFrame:
    """One row per host: its documents, and the expected share of failures under each rule.

    The shares are posterior means under a beta prior whose mean and spread are those of
    the hosts' own shares. Rows without a host are left out.
    """
    rules = failed_rules(F.col(measures))
    hosts = materialize(
        df.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(failed.cast("long")).alias(rule) for rule, failed in rules.items()))
    )
    shares = {rule: F.col(rule) / F.col("n") for rule in rules}
    usual = hosts.agg(
        *(F.coalesce(F.avg(share), F.lit(0.0)).alias(f"{rule}_mean") for rule, share in shares.items()),
        *(F.coalesce(F.var_pop(share), F.lit(0.0)).alias(f"{rule}_var") for rule, share in shares.items()),
    ).first()
    expected = []
    for rule in rules:
        mean, var = usual[f"{rule}_mean"], usual[f"{rule}_var"]
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1000.0) if var > 0 else 1000.0
        expected.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(rule))
    return hosts.select("host", "n", *expected)


def judge_documents(df: DataFrame, text: str = "text", host: str = "source", into: str = "quality") -> DataFrame:
    """Add the struct ``into``: the measures, ``base_failed`` and ``kept``.

    A document is kept if it has at least 20 words, at most 30% of them in repeated
    windows, and its host isn't expected to fail any rule for more than half of its
    documents. Null texts count as empty, so they fail. Rows without a host are judged by
    their text alone. Repeated rows are judged alike, and each counts for its host.

    The texts are measured twice, once for the hosts and once for the rows returned: that
    is cheaper than to shuffle or store them.
    """
    # Names that no column of the caller can have, whatever else the rows carry.
    measures, verdict_host = f"{into}__measures", f"{into}__host"
    slim = df.select(F.col(host).alias("host"), text_measures(text).alias("measures"))
    hosts = host_verdicts(slim, "host", "measures")
    rules = list(failed_rules(F.col(measures)))
    bad = hosts.where(F.greatest(*rules) > MOST_FAILURES).select(F.col("host").alias(verdict_host))
    m = F.col(measures)
    rule = failed_rules(m)
    base_failed = rule["short"] | rule["repetitive"]
    return (
        df.withColumn(measures, text_measures(text))
        .join(bad, F.col(host) == F.col(verdict_host), "left")
        .withColumn(
            into,
            F.struct(
                *(m[name].alias(name) for name in MEASURES),
                base_failed.alias("base_failed"),
                (~base_failed & F.col(verdict_host).isNull()).alias("kept"),
            ),
        )
        .drop(measures, verdict_host)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return judge_documents(documents).select("doc_id", "quality.*")
