"""The shuffle into shards: a permutation with an inverse, level shards, and the same result however rows are dealt."""

import zlib
from collections import Counter

import numpy as np
import pytest


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_and_its_inverse(count):
    from roadflow.llm.shuffled_shards import permuted, places, row_numbers

    rows = np.arange(count)
    for seed in (0, 1, 987654321012):
        at = permuted(rows, count, seed)
        assert sorted(at) == list(rows)
        assert (permuted(at, count, seed, back=True) == rows).all()
        assert (row_numbers(*places(rows, count, 7, seed), count, 7, seed) == rows).all()
    if count >= 1000:
        # Neighbours are torn apart: few rows stay near their old place, and seeds give different orders.
        assert np.mean(abs(permuted(rows, count) - rows) < count / 100) < 0.05
        assert np.mean(permuted(rows, count) == permuted(rows, count, 1)) < 0.01


def test_large_numbers_stay_in_range():
    from roadflow.llm.shuffled_shards import permuted

    count = 50_000_000_001
    rows = np.array([0, 1, 2**31, 2**32 + 7, count - 1])
    at = permuted(rows, count)
    assert ((0 <= at) & (at < count)).all() and (permuted(at, count, back=True) == rows).all()


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: null and repeated ids, and one row that makes up a third of the table."""
    plain = [(i, f"text {i}", 1) for i in range(300)]
    return plain + [(None, "no id", 2), (None, "no id either", 2), (5, "same id", 1), (7, None, 1)] + [(9, "copy", 3)] * 150


def test_places_do_not_depend_on_partitions(spark, rows):
    from roadflow.llm.shuffled_shards import shuffled_shards

    df = spark.createDataFrame(rows, "id long, text string, shard int")
    results = []
    for n in (1, 7):
        placed = shuffled_shards(df.repartition(n), ["id", "text"], shards=11).collect()
        assert Counter((r.id, r.text) for r in placed) == Counter(row[:2] for row in rows)
        assert sorted(r.row_number for r in placed) == list(range(len(rows)))
        slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(11)}
        assert all(found == list(range(len(found))) for found in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        results.append(Counter((r.id, r.text, r.shard, r.slot) for r in placed))
    assert results[0] == results[1]
    in_order = [r.id for r in sorted(placed, key=lambda r: r.row_number)]
    assert in_order == sorted((row[0] for row in rows), key=lambda i: -1 if i is None else i)
    assert shuffled_shards(df.limit(0), ["id"]).count() == 0


def test_written_shards_hold_their_rows_in_order(spark, rows, scratch):
    from roadflow.llm.shuffled_shards import shuffled_shards, write_shards

    placed = shuffled_shards(spark.createDataFrame(rows, "id long, text string, n int"), ["id", "text"], shards=4)
    write_shards(placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter(tuple(r) for r in back.select(*placed.columns).collect()) == Counter(tuple(r) for r in placed.collect())
    for shard in range(4):
        slots = [r.slot for r in spark.read.parquet(f"{scratch}/shards/shard={shard}").coalesce(1).collect()]
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (113, 114)


def test_documents_have_a_place_each(spark, data_root):
    from roadflow.llm.shuffled_shards import document_shards

    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    placed = document_shards(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    assert {r.law for r in placed} == {"rows"} and {r.shard for r in placed} == set(range(40))
