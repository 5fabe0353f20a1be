"""How far the sources of each language differ in the terms they use.

Each task splits its texts with Arrow functions, encodes the terms as a dictionary and counts
them by group, so that only one row per source and term leaves it. Merged counts are columnar
shards of terms; each shard compares all sources of a language at once, and its sums are added up.

A term is a run of ASCII letters and non-ASCII characters, with A to Z in lower case. A source's
share ``p`` of a term is in billionths, with 2 added to each count, and two shares ``p`` and ``q``
differ by ``(p - q)**2 / (p + q)``, rounded down. All of it is whole numbers, so that results don't
depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.session import materialize

NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 10
TOP_TERMS = 10
ADDED = 2

# Text that a task splits at a time, and counts that it merges before it hands them on.
SLICE_BYTES = 2 << 20
MERGE_ROWS = 1 << 19
# Shares that a task compares at a time.
BLOCK_CELLS = 1 << 20

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
DIVERGENCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``SLICE_BYTES`` of text, or one row with more."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _counted(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term and the rows that hold it, by language and source.

    The term '' stands for the group itself, with no occurrences, so that groups without terms are known.
    """
    groups = pa.table({"lang": rows["lang"], "source": rows["source"]}).group_by(["lang", "source"], use_threads=False).aggregate([])
    split = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), NO_TERM)
    terms, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(terms, "")
    terms, row = pc.dictionary_encode(terms.filter(real)), row.filter(real)
    in_row = pa.table({"row": row, "code": terms.indices}).group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    held = pa.table(
        {
            "lang": pc.take(rows["lang"], in_row["row"]),
            "source": pc.take(rows["source"], in_row["row"]),
            "term": pc.take(terms.dictionary, in_row["code"]),
            "n": in_row["count_all"],
            "docs": pa.repeat(pa.scalar(1, pa.int64()), len(in_row)),
        }
    ).cast(COUNTS)
    none = pa.repeat(pa.scalar(0, pa.int64()), len(groups))
    marks = pa.table([groups["lang"], groups["source"], pa.repeat(pa.scalar(""), len(groups)), none, none], schema=COUNTS)
    return _merged([held, marks])


def _merged(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    sums = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*keys, "n_sum", "docs_sum"]).rename_columns(COUNTS.names)


def partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task's rows (lang, source, text), handed on whenever they pass ``MERGE_ROWS``."""
    held: list[pa.Table] = []
    for batch in batches:
        for rows in _slices(batch):
            held.append(_counted(rows))
            if sum(map(len, held)) > MERGE_ROWS:
                held = [_merged(held)]
                if len(held[0]) > MERGE_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)`` by long division, exact for totals below 9 * 10**15."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return whole + 1


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _leading_terms(lang: str, sources: pa.Array, terms: pa.Array, own: np.ndarray, p: np.ndarray, q: np.ndarray) -> pa.Table:
    """The terms of a block that set a source most apart from its language; no source has more than ``TOP_TERMS``."""
    source, term = np.nonzero((own > 0) & (p > q))
    found = pa.table({"source": source, "item": terms.take(pa.array(term)), "value": differences(p[source, term], q[term])})
    found = found.take(pc.sort_indices(found, [("source", "ascending"), ("value", "descending"), ("item", "ascending")]))
    source = found["source"].to_numpy()
    top = np.arange(len(source)) - np.searchsorted(source, source) < TOP_TERMS
    found = found.filter(pa.array(top))
    same = [pa.repeat(pa.scalar(text), len(found)) for text in (lang, "term")]
    return pa.table([same[0], sources.take(found["source"].combine_chunks()), same[1], found["item"], found["value"]], schema=DIVERGENCES)


def _pairs(lang: str, sources: pa.Array, sums: np.ndarray) -> pa.Table:
    """Both directions of the sums above the diagonal."""
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    same = [pa.repeat(pa.scalar(text), len(a)) for text in (lang, "pair")]
    return pa.table([same[0], sources.take(pa.array(a)), same[1], sources.take(pa.array(b)), (sums + sums.T)[a, b]], schema=DIVERGENCES)


def compared_shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial results of one shard: its terms' counts by source, in order of language, with the language's totals.

    Holds one number for each pair of sources of one language at a time.
    """
    lang, sources, sums = None, None, None
    for batch in batches:
        for now in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], now))
            if now != lang:
                if sums is not None:
                    yield from _pairs(lang, sources, sums).to_batches()
                sources = rows["sources"][0].values.field("source")
                # Totals with what is added to each count.
                total = rows["sources"][0].values.field("n").to_numpy() + ADDED * rows["vocabulary"][0].as_py()
                every = total.sum() - (len(total) - 1) * ADDED * rows["vocabulary"][0].as_py()
                lang, sums = now, np.zeros((len(sources), len(sources)), np.int64)
            rows = rows.filter(pc.not_equal(rows["term"], ""))
            width = max(1, BLOCK_CELLS // len(sources))
            for at in range(0, len(rows), width):
                block = rows.slice(at, width)
                held = pc.list_flatten(block["counts"])
                own = np.zeros((len(sources), len(block)), np.int64)
                own[pc.index_in(held.field("source"), sources).to_numpy(), pc.list_parent_indices(block["counts"]).to_numpy()] = held.field("n").to_numpy()
                p, q = shares(own + ADDED, total[:, None]), shares(own.sum(axis=0) + ADDED, every)
                for a in range(len(sources) - 1):
                    sums[a, a + 1 :] += differences(p[a], p[a + 1 :]).sum(axis=1)
                yield from _leading_terms(lang, sources, block["term"], own, p, q).to_batches()
    if sums is not None:
        yield from _pairs(lang, sources, sums).to_batches()


def source_divergences(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS) -> DataFrame:
    """How each source of a language differs from every other one, and by which terms from the whole language.

    Rows (lang, source, part, item, value, rank): for ``pair``, item is another source and value the
    sum over all terms; for ``term``, item is one of the ten terms that the source uses most above
    the language's share. Terms in fewer than ``min_docs`` rows of a language are left out. Nulls count
    as empty texts and names; a language without terms has pairs of value 0. An empty table gives no rows.
    """
    named = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    parts = named.mapInArrow(partial_counts, "lang string, source string, term string, n long, docs long")
    merged = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = materialize(terms.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"))
    by_source = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("vocabulary"))
    totals = by_source.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")).join(vocabulary, "lang")
    # One entry for each source, where the result has a row for each pair of them.
    shards = kept.join(F.broadcast(totals), "lang").sortWithinPartitions("lang")
    found = shards.select("lang", "term", "counts", "sources", "vocabulary").mapInArrow(compared_shares, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of each language of the documents table."""
    return source_divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
