"""Near duplicates and repeated passages against brute force, toxicity on held-out rows, and the pipeline."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


def _words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: a large group of near copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(2)
    base, shared = _words(rng, 120), _words(rng, 70)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(60):
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = f"x{rng.random()}"
        texts.append(" ".join(text))
    texts += [" ".join(_words(rng, 40) + shared + _words(rng, rng.randint(0, 60))) for _ in range(20)]
    texts += [texts[-1]] * 5 + [" ".join(_words(rng, 200)) for _ in range(20)]
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id long")


def _groups(rows):
    sets = {}
    for r in rows:
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("blocks, most", [(None, 16), (8, 16), (8, 1)])
def test_near_duplicate_groups(copies, monkeypatch, blocks, most):
    from roadflow.llm import near_dedup

    if blocks:  # so that even small lists and groups are dealt to several tasks
        monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", blocks)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
        monkeypatch.setattr(near_dedup, "MOST_BLOCKS", most)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(copies).collect()}
    assert got == _groups(copies.collect())


def test_near_duplicates_of_an_empty_table(copies):
    from roadflow.llm.near_dedup import near_duplicates

    assert near_duplicates(copies.limit(0)).count() == 0


def test_near_duplicates_broadcast_no_table(copies):
    from roadflow.llm.near_dedup import _posting_lists, near_duplicates, signatures

    sets = copies.select(F.col("doc_id").alias("id"), signatures("text").alias("s")).select("id", "s.*")
    for df in (_posting_lists(sets), near_duplicates(copies)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_passages(copies):
    from roadflow.llm.repeats import repeated_passages

    places = defaultdict(list)
    for r in copies.collect():
        w = (r.text or "").split()
        for i in range(len(w) - 49):
            places[tuple(w[i : i + 50])].append((r.doc_id, i))
    want = defaultdict(set)
    for found in places.values():
        for doc, i in found if len(found) > 1 else ():
            want[doc].update(range(i, i + 50))
    got = {r.doc_id: {i for p in r.passages for i in range(p.start, p.end)} for r in repeated_passages(copies).collect()}
    assert got == dict(want)


def test_toxicity_on_held_out_texts(spark):
    from roadflow.llm.toxicity import fit_toxicity, with_toxicity

    rng = random.Random(4)
    rows = []
    for i in range(900):  # made-up texts; the label follows two made-up words
        toxic = i % 4 == 0
        words = _words(rng, rng.randint(5, 80))
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["nastyword", "uglyword"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = fit_toxicity(docs.where("doc_id < 700"))
    assert 0 < (weights != 0).sum() < 5000
    held_out = with_toxicity(docs.where("doc_id >= 700"), weights).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held_out) >= 0.95 * len(held_out)
    odd = with_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), weights).collect()
    assert odd[0].score == odd[1].score < 0.5


def test_pipeline(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.where("size(ids) = 0").count() == 0


@pytest.mark.parametrize("clash", [False, True])
def test_stages_with_repeated_rows_and_null_ids(spark, monkeypatch, clash):
    from collections import Counter

    import corpus_pipeline
    from roadflow.llm.mixing import mix_sources

    if clash:  # as if all rows had the same first hash
        second = corpus_pipeline.row_hash(1)
        monkeypatch.setattr(corpus_pipeline, "row_hash", lambda seed: second if seed else F.lit(1 << 40))
    rng = random.Random(6)
    texts = [" ".join(_words(rng, 30)) for _ in range(40)]
    rows = [(i if i % 4 else None, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += rows[:10] * 2 + [(5, "another text of the same id", "en", "a", 27), (90, texts[7], "en", "b", len(texts[7]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    once = Counter(tuple(r) for r in corpus_pipeline.near_dedup(spark, docs, "").collect())
    assert once == Counter(set(rows[:-1]))
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.count() == mix_sources(corpus_pipeline.with_row_key(docs), key="row").agg({"copies": "sum"}).first()[0]
    assert mixed.where("doc_id is null").count() > 0
