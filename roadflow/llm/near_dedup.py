"""Near-duplicate documents: an inverted join on MinHash signatures, confirmed on full shingle sets.

1. Texts with equal shingle sets are represented by the one with the lowest id.
2. A signature has 32 coordinates. Pairs that agree on 13 or more are candidates; such
   pairs agree on at least one of the first 20, so a document is posted under those only.
   Within a posting list, agreements are counted on the signatures and a spanning forest of
   the candidate pairs is kept, never the pairs themselves.
3. Each group of connected candidates is searched for pairs with enough common shingles,
   again keeping a spanning forest.

At a resemblance of 0.75, two signatures miss 13 agreements once in about 100,000 pairs.

Lists and groups too large for one task are cut into blocks, and each pair of blocks is searched by a
task of its own. The members of a list with very many blocks are posted again first, under two
coordinates each. So no pair is lost, however large the group.

Both sides of every join grow with the corpus. Spark expects one element in each array, so it takes
signatures and what is derived from them for small tables; the hint keeps it from broadcasting these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.components import components
from roadflow.llm.words import hashed_words, mixed, slices, word_windows
from roadflow.session import materialize

SHINGLE_WORDS = 5
COORDINATES = 32
LEAST_AGREEMENTS = 13
PERCENT = 75
# What one side of a task's block holds: signatures of a list, shingles of a group.
BLOCK_SIGNATURES = 8192
BLOCK_SHINGLES = 2_000_000
# A list of more blocks is split by a second coordinate, which copies a row about ten times; blocks copy it once each.
MOST_BLOCKS = 16

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

Search = Callable[[pd.DataFrame], list[tuple[int, int]]]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word runs, A-Z in lower case; of all words if fewer."""
    words, offsets = hashed_words(texts, lower=True)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        out.append(np.unique(word_windows(words[start:end], min(SHINGLE_WORDS, max(1, int(end - start))))))
    return out


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        part = shingles[k : k + 4096, None] * _SEEDS
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(texts: pd.Series) -> pd.DataFrame:
    rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), _signature(s)) for part in slices(texts) for s in shingle_sets(part)]
    return pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"])


def signatures(text: str) -> Column:
    """Struct of a text's number of shingles, an id of its shingle set, and its MinHash signature."""
    return F.pandas_udf(_signatures, "n_shingles long, set_id binary, signature array<int>")(F.col(text))


def _blocked(df: DataFrame, group: str, member: str, weight: Column, most: int) -> DataFrame:
    """Deal the rows of groups with two members or more to blocks: ``task`` names a group and a pair of blocks."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("members"), F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    rows = df.join(sizes.where("members > 1").hint("merge"), group)
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.array(F.least(own, other), F.greatest(own, other)))
    # A single block needs no partner; of several, each meets all others, and so itself too.
    pairs = F.when(F.col("blocks") == 1, F.array(F.array(F.lit(0), F.lit(0)))).otherwise(F.filter(pairs, lambda p: p[0] != p[1]))
    return rows.withColumn("pair", F.explode(pairs)).withColumn("task", F.xxhash64(group, "pair")).drop("members", "blocks", "pair")


def _searched(rows: DataFrame, search: Search) -> DataFrame:
    """Run ``search`` on the rows of each task, many small tasks to a partition; gives the links (a, b)."""

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            tasks = rest["task"].to_numpy()
            if len(tasks) and tasks[0] != tasks[-1]:
                whole = int(np.flatnonzero(tasks != tasks[-1])[-1]) + 1
                yield pd.DataFrame(_of_tasks(rest.iloc[:whole], search), columns=["a", "b"], dtype=np.int64)
                rest = rest.iloc[whole:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield pd.DataFrame(_of_tasks(rest, search), columns=["a", "b"], dtype=np.int64)

    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(over, "a long, b long")


def _of_tasks(rows: pd.DataFrame, search: Search) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(rows["task"].to_numpy())) + 1
    links: list[tuple[int, int]] = []
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        links += search(rows.iloc[start:end])
    return links


def _forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of ``n`` items; ``linked`` says which of some items are linked with one.

    Each item is held against those not reached yet, so a group whose members are all
    alike is done after a few steps.
    """
    free, links = np.arange(1, n), []
    queue = [0]
    while len(free):
        if not queue:
            queue, free = [int(free[0])], free[1:]
            continue
        item = queue.pop()
        hit = linked(item, free)
        links += [(item, i) for i in free[hit].tolist()]
        queue += free[hit].tolist()
        free = free[~hit]
    return links


def _search_signatures(rows: pd.DataFrame) -> list[tuple[int, int]]:
    ids = rows["id"].to_numpy()
    signs = np.stack(rows["signature"].to_list())
    return [(ids[a], ids[b]) for a, b in _forest(len(ids), lambda i, free: (signs[free] == signs[i]).sum(1) >= LEAST_AGREEMENTS)]


def _search_texts(rows: pd.DataFrame) -> list[tuple[int, int]]:
    ids = rows["id"].to_numpy()
    sets = [s for part in slices(rows["text"]) for s in shingle_sets(part)]
    sizes = np.array([len(s) for s in sets])
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    has = np.zeros(len(names), np.int64)

    def linked(item: int, free: np.ndarray) -> np.ndarray:
        nonlocal number, ends
        own = number[ends[item] - sizes[item] : ends[item]]
        has[own] = 1
        if 2 * len(free) > len(ids):
            common = np.add.reduceat(has[number], ends - sizes)[free]
        else:
            common = np.array([has[number[ends[i] - sizes[i] : ends[i]]].sum() for i in free])
        has[own] = 0
        return 100 * common >= PERCENT * (sizes[item] + sizes[free] - common)

    return [(ids[a], ids[b]) for a, b in _forest(len(ids), linked)]


def _posting_lists(sets: DataFrame) -> DataFrame:
    """Members (id) of the posting lists that a task searches (task); lists with one member are left out.

    A pair with enough agreements has its first among the posted coordinates, and its second at most one
    behind them. So the pairs of a large list are found again in the lists of two coordinates.
    """
    last = COORDINATES - LEAST_AGREEMENTS
    posted = sets.select("id", F.posexplode(F.slice("signature", 1, last + 1))).select("id", "pos", F.xxhash64("pos", "col").alias("value"))
    sizes = posted.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sized = posted.join(sizes.hint("merge"), "value")
    is_large = F.col("members") > MOST_BLOCKS * BLOCK_SIGNATURES
    large = sized.where(is_large).join(sets.select("id", "signature").hint("merge"), "id")
    behind = F.sequence(F.col("pos") + 1, F.lit(last + 1))
    both = F.transform(behind, lambda p: F.xxhash64("value", p, F.get("signature", p)))
    lists = sized.where(~is_large).select("id", "value").unionByName(large.select("id", F.explode(both).alias("value")))
    return _blocked(lists, "value", "id", F.lit(1), BLOCK_SIGNATURES).select("id", "task")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Documents are linked if they share at least 75% of all five-word shingles of both;
    ``component_id`` is the smallest id that links lead to. Texts without words (or null)
    have no shingles and are linked with nothing. Keys must be whole numbers; rows that
    repeat a key get the same component.
    """
    signed = materialize(df.select(F.col(key).alias("id"), signatures(text).alias("s")).select("id", "s.*"))
    sets = materialize(signed.where("n_shingles > 0").groupBy("set_id", "n_shingles", "signature").agg(F.min("id").alias("id")))
    listed = _posting_lists(sets).join(sets.select("id", "signature").hint("merge"), "id")
    groups = components(_searched(listed.select("task", "id", "signature"), _search_signatures))

    members = groups.withColumnRenamed("node", "id").join(sets.select("id", "n_shingles").hint("merge"), "id")
    blocks = _blocked(members, "component", "id", F.col("n_shingles"), BLOCK_SHINGLES)
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    linked = components(_searched(blocks.select("task", "id").join(texts.hint("merge"), "id"), _search_texts))

    of_set = sets.join(linked.withColumnRenamed("node", "id").hint("merge"), "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(of_set.hint("merge"), "set_id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
