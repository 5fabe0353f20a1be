"""Differences between sources against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, min_docs):
    """The result by its definition, term by term in Python's own whole numbers."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        every = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(every)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            above = [(-f(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:10])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: a source with a third of them, ties, nulls, control characters, and letters outside ASCII."""
    rng = random.Random(11)
    words = ["Öl", "öl", "É", "naïve", "x\x00y", "a_b", "don't", "日本", "🙂", "Z{z}", "[q]", *(f"t{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de"]), rng.choice(["big", "big", "b", "c", None])) for _ in range(300)]
    rows += [(None, None, None), ("", "en", "empty"), ("1 2 3", "fr", "x"), ("", "fr", "y"), ("only here", "it", "z"), ("Long " * 30000, "en", "c")]
    return rows + rows[:20]


@pytest.fixture()
def by_value():
    """Lets Python workers see the sizes that a test sets, since they otherwise import the module anew."""
    from roadflow.llm import source_audit

    cloudpickle.register_pickle_by_value(source_audit)
    yield source_audit
    cloudpickle.unregister_pickle_by_value(source_audit)


@pytest.mark.parametrize("small", [False, True])
def test_divergences_equal_a_plain_count(spark, texts, monkeypatch, by_value, small):
    source_audit = by_value
    if small:  # so that tasks slice texts, hand on counts and compare blocks many times
        for name, value in (("SLICE_BYTES", 500), ("MERGE_ROWS", 50), ("BLOCK_CELLS", 12)):
            monkeypatch.setattr(source_audit, name, value)
    df = spark.createDataFrame([(*row, 1, "x") for row in texts], "text string, lang string, source string, n long, term string").repartition(5)
    got = [tuple(r) for r in source_audit.source_divergences(df).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(texts, 10)
    assert source_audit.source_divergences(df.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    import numpy as np

    from roadflow.llm.source_audit import shares

    rng = random.Random(5)
    totals = [rng.randint(1, 9 * 10**15) for _ in range(2000)]
    counts = [rng.randint(0, total) for total in totals]
    assert shares(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * c // t for c, t in zip(counts, totals)]
