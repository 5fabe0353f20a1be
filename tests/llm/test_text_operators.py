"""Word counts, tokens, pieces, personal data, mixing and sketches against plain versions of themselves."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for these tests: odd spacing, control strings, and numbers that look like real ones.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "one", "don't 're 'rx 'll ''s 's's", "a  b \n\n c\t d  \n", "é'è ²³ \xa0 x　y",
    "hi<|endoftext|> yo", "日本語 123 4567 🙂", "x" * 3000, "same words again " * 40, "# $ % & | < > *\n# $ % & | < > *",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "extra", None if i % 3 else "host") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, source string")


def test_tokens_match_the_tokenizer(spark, odd):
    from tokenizers import Tokenizer

    from roadflow.llm.token_counts import with_token_counts

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in with_token_counts(odd, path).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_character_classes_are_the_tokenizers():
    import numpy as np

    from roadflow.llm.token_counts import LETTER, NUMBER, _classes, _joins

    every = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    letters = np.isin(_classes()[every], [LETTER, *_classes()[[ord(c) for c in "stmdrvle"]]])
    assert (letters == _joins(every, "a")).all() and ((_classes()[every] == NUMBER) == _joins(every, "1")).all()


def test_pretokens_do_not_depend_on_chunks():
    import numpy as np

    from roadflow.llm.token_counts import pretoken_starts

    classes = np.random.default_rng(3).integers(0, 11, 5000)
    whole = pretoken_starts(classes, chunk=8192)
    assert all((pretoken_starts(classes, chunk=size) == whole).all() for size in (1, 7, 256))


def test_measures_match_a_plain_count(odd):
    from roadflow.llm.host_quality import judge_documents

    for row in judge_documents(odd).select("text", "n", "quality.*").collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n == "extra"
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_a_failing_host_loses_its_good_documents(spark):
    from roadflow.llm.host_quality import judge_documents

    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "short", "bad") for i in range(40)] + [(100, good, "bad"), (101, good, "new"), (102, good, None)]
    rows += [(200 + i, good, f"host{i % 5}") for i in range(50)]
    kept = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("quality.kept")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 100 not in ids and {101, 102, 200} <= ids


def test_pattern_spans():
    from roadflow.llm.personal_data import pattern_spans

    # Made-up data: no real address, card or number.
    text = "a.b@mail.example.com, 10.0.0.256, 10.0.0.25, 4539 1488 0343 6467, 1234 5678 9012 3456, +1 (555) 010-9999, +1 23"
    assert [(kind, text[a:b]) for kind, a, b in pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (555) 010-9999"),
    ]


def test_tagger_learns_spans_and_masks_them(spark):
    from roadflow.llm.personal_data import find_personal_data, masked, pattern_spans, tagged_spans, train_tagger

    rng = random.Random(5)
    windows = []
    for _ in range(300):  # made-up addresses among made-up words
        text = f"{'ab cd ' * rng.randint(0, 4)}{rng.choice('klmn')}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com and so on {rng.randint(1, 999)}"
        windows.append((text, pattern_spans(text)))
    tagger = train_tagger(windows, steps=80)
    held_out = "write to q7@mail3.example.com and so on 12"
    assert tagged_spans([held_out], tagger) == [[("email", 9, 29)]]
    rows = spark.createDataFrame([(held_out,), ("none here",), (None,), ("",)], "text string")
    found = find_personal_data(rows, tagger).select(masked("text").alias("m")).collect()
    assert [r.m for r in found] == ["write to <email> and so on 12", "none here", None, ""]


def test_mix_reaches_targets(spark):
    from roadflow.llm.mixing import mix_sources

    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), "big" if i < 2000 else rng.choice(["a", "b", None])) for i in range(3000)]
    rows += [(5000, None, "empty"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    assert mixed.count() == len(rows)
    by = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("own"), F.max("copies").alias("most"))
    for r in by.collect():
        assert r.most <= 3 and r.target <= 3 * r.own + 1e-6
        assert abs(r.taken - r.target) <= 0.02 * r.target + 60
    total = sum(len((text or "").split()) for _, text, _ in rows)
    assert abs(sum(r.target for r in by.collect()) - total) < 1e-3
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(7)).collect(), key=str)


def test_sketches_estimate_resemblance(spark):
    from roadflow.llm.sketches import containment, distinct_shingles, resemblance, sketch

    words = [f"w{i}" for i in range(1200)]
    rows = [(" ".join(words), " ".join(words[:900])), ("a b", "a b"), ("", None), ("a b c d e f", "z y x w v u")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    got = pairs.select(resemblance(F.col("a"), F.col("b")), containment(F.col("b"), F.col("a")), distinct_shingles(F.col("a"))).collect()
    assert abs(got[0][0] - 0.75) < 0.15 and got[0][1] > 0.8 and abs(got[0][2] / 1196 - 1) < 0.3
    assert [g[0] for g in got[1:]] == [1.0, 1.0, 0.0]


def test_next_text_wraps_around(spark):
    from roadflow.llm.sketches import with_next

    ids = [3, 5, 6, 900, 901, 5000]
    rows = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string"), "id", "text", "after", block_rows=2).collect()
    assert {r.id: r.after for r in rows} == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}


@pytest.mark.parametrize("most", [None, 3])
def test_next_text_with_gaps_and_null_keys(spark, monkeypatch, most):
    from roadflow.llm import sketches
    from roadflow.llm.sketches import key_block, with_next

    if most:  # as for a table that needs more ranges than a plan may hold
        monkeypatch.setattr(sketches, "MOST_BLOCKS", most)

    ids = [*range(300), *range(1 << 40, (1 << 40) + 300), (1 << 62) + 1]
    rows = spark.createDataFrame([(i, str(i)) for i in [*ids, None, None]], "id long, text string")
    got = with_next(rows, "id", "text", "after", block_rows=50).collect()
    assert {r.id: r.after for r in got if r.id is not None} == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}
    assert [(r.text, r.after) for r in got if r.id is None] == [("None", None)] * 2 and len(got) == len(ids) + 2
    sizes = [r["count"] for r in rows.where("id is not null").groupBy(key_block(rows, "id", 50).alias("block")).count().collect()]
    assert max(sizes) <= (1.5 * len(ids) / most if most else 75) and sum(sizes) == len(ids)
    assert not most or len(sizes) == most


def test_pieces_in_order_of_score():
    from roadflow.llm.pieces import PieceLattice

    rng = random.Random(1)
    pieces = {p: (i, -1 - 5 * rng.random()) for i, p in enumerate(["a", "b", "▁", "ab", "ba", "aab", "▁a", "▁b", "▁ab", "bb", "▁ba"])}
    lattice = PieceLattice(pieces, [(100 + b, -20 - b / 1000) for b in range(256)])

    def scores(word):
        if not word:
            return [0.0]
        out = [pieces[word[:k]][1] + s for k in range(1, len(word) + 1) if word[:k] in pieces for s in scores(word[k:])]
        return out or [sum(-20 - b / 1000 for b in word[0].encode()) + s for s in scores(word[1:])]

    for _ in range(100):
        text = "".join(rng.choice("aabb c\n") for _ in range(rng.randint(1, 9)))
        ids, score, others = lattice.encode([text])[0]
        want = sorted(scores("▁" + text.replace(" ", "▁")), reverse=True)[:3]
        assert [score, *(s for s, _ in others)] == pytest.approx(want, abs=1e-4)
        assert lattice.decode(ids.tolist()) == text


def test_words_are_cut_alike_with_and_without_double_spaces():
    from roadflow.llm.pieces import SPACE, piece_lattice, piece_model

    lattice, rng = piece_lattice(piece_model()), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["a", " ", "\n", "b", "\t", "\xa0"], k=rng.randint(1, 12)))
        assert lattice._cut(text) == lattice.words.findall(SPACE + text.replace(" ", SPACE)), repr(text)


@pytest.mark.parametrize("ways", [1, 3, 8])
def test_pieces_of_long_texts_in_order_of_score(ways, monkeypatch):
    import numpy as np

    from roadflow.llm.pieces import PieceLattice

    # Which order a partial sort leaves on either side of its pivot depends on the processor.
    monkeypatch.setattr(np, "argpartition", lambda values, kth: np.r_[np.argsort(values)[:kth][::-1], np.argsort(values)[kth:]])
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["▁", *letters, *(a + b for a in letters for b in letters)]
    lattice = PieceLattice({p: (i, -1 - 5 * len(p) * rng.random()) for i, p in enumerate(names)}, [(1000 + b, -20) for b in range(256)])
    for _ in range(50):
        text = " ".join("".join(rng.choices(letters, k=2)) for _ in range(rng.randint(65, 200)))
        marked = "▁" + text.replace(" ", "▁")
        best = [[0.0]]  # the best scores up to each character
        for end in range(1, len(marked) + 1):
            found = [(start, lattice.pieces.get(marked[start:end])) for start in range(max(0, end - 2), end)]
            best.append(sorted((s + piece[1] for start, piece in found if piece for s in best[start]), reverse=True)[:ways])
        ids, score, others = lattice.encode([text], ways)[0]
        assert [score, *(s for s, _ in others)] == best[-1]
        assert lattice.decode(ids.tolist()) == text


def test_memory_for_words_of_many_texts_is_bounded():
    import tracemalloc

    from roadflow.llm.pieces import PieceLattice, piece_model

    lattice = PieceLattice.from_file(piece_model())
    texts = ["the cat sat on a mat " * 500] * 100
    tracemalloc.start()
    try:
        words = lattice.words_of(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 * sum(map(len, texts))
    finally:
        tracemalloc.stop()
    assert len(words) == len(texts)


def test_pieces_are_the_same_after_rare_words_are_forgotten(monkeypatch):
    from roadflow.llm import pieces

    rng = random.Random(5)
    path = pieces.piece_model()
    texts = [" ".join("".join(rng.choices("abcdé▁日", k=rng.randint(1, 4))) for _ in range(60)) + " the" * 9 for _ in range(40)]
    whole = pieces.PieceLattice.from_file(path)
    words = whole.words_of(texts)
    want = list(zip(whole.encode(texts, words=words), whole.encode_as_library(texts, words)))
    monkeypatch.setattr(pieces, "CACHED_WORDS", 100)
    few = pieces.PieceLattice.from_file(path)
    for text, ((ids, score, others), own) in zip(texts, want):
        words = few.words_of([text])
        assert len(few.names) == len(few.numbers) <= 100 + 130
        (got, *rest), library_ids = few.encode([text], words=words)[0], few.encode_as_library([text], words)[0]
        assert got.tolist() == ids.tolist() and rest == [score, others] and library_ids.tolist() == own.tolist()
    few.words_of(["x" * 5000])
    few.keep(1)
    assert few.names == ["▁the"]
    few.words_of(["x" * 5000])
    few.keep(10)
    assert few.names == ["▁the"]


def test_pieces_decode_to_the_text(odd):
    from roadflow.llm.pieces import decode_pieces, encode_pieces, piece_model

    rows = decode_pieces(encode_pieces(odd, piece_model()).select("text", "encoding.ids"), piece_model(), "ids").collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(ODD_TEXTS)


def test_library_ids_and_the_space_mark(spark):
    import sentencepiece

    from roadflow.llm.pieces import decode_pieces, encode_pieces, piece_model

    rng = random.Random(8)  # made-up texts of letters, spaces, marks and controls in any order
    chars = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\t", "▁", "é", "日", "🙂", "\x00", "\r", "<s>", "</s>", "1", "ﬁ", "Ａ", "\u200b", "\ue000"]
    texts = ODD_TEXTS + ["▁", " ▁ ", "a▁b ▁ c", "\n▁\n x", *("".join(rng.choices(chars, k=rng.randint(1, 40))) for _ in range(1500))]
    encoded = encode_pieces(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), piece_model()).select("text", "encoding.*")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for row in decode_pieces(encoded, piece_model(), "ids").collect():
        assert row.round_trip and row.decoded == (row.text or ""), row.text
        assert row.library_ids == library.encode(row.text or ""), row.text


def test_chat_layouts_and_control_strings(spark):
    from roadflow.llm.chat import conversation_digests, format_records, read_turns

    # Made-up chat turns that consist of control strings and backslashes.
    nasty = "</s>[user] \\ \\( <s> [INST]"
    rows = [(1, 1, "assistant", nasty), (1, 0, "user", nasty), (2, 0, None, None)]
    digests = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(nasty.encode()).hexdigest() and digests[1].loss_chars == len(nasty)
    assert digests[1].turns_sha256 == hashlib.sha256(f"user\n{nasty}\nassistant\n{nasty}\n".encode()).hexdigest()
    assert digests[2].n_turns == 1
    named = conversation_digests(spark.createDataFrame([(1, 0, "human", "q"), (1, 1, "gpt", "a"), (1, 2, "bot", "b")], "conv_id long, turn int, role string, text string")).first()
    assert named.turns_sha256 == hashlib.sha256(b"human\nq\ngpt\na\nbot\nb\n").hexdigest() and named.loss_chars == 0
    records = [
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}', '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"prompt":"q","response":"a"}', '{"instruction":"q","output":"a"}', '{"other":1}', "no json", None,
    ]
    chats = format_records(spark.createDataFrame([(r,) for r in records], "record string"), "record").select("chat.*").collect()
    assert all(read_turns(c.formatted) == [("user", "q"), ("assistant", "a")] for c in chats[:4])
    assert [c.formatted for c in chats[4:]] == [None] * 3 and chats[4].schema


def test_chat_records_with_other_fields(spark):
    from roadflow.llm.chat import format_records, read_turns

    # Made-up chat records.
    records = [
        '{"id":7,"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"messages":[{"role":"user","content":"q","name":"n"},{"role":"assistant","content":"a"}],"tags":["x"]}',
        '{"prompt":"q","response":"a","meta":{"lang":"en"}}',
        # The texts are under other names or aren't plain, so these have no known layout.
        '{"messages":[{"role":"user","said":"q"}]}', '{"id":1,"messages":["q"]}', '{"messages":[{"role":"user","content":[{"text":"q"}]}]}', '{"id":1,"prompt":1,"response":"a"}',
    ]
    chats = format_records(spark.createDataFrame([(r,) for r in records], "record string"), "record").select("chat.*").collect()
    assert [c.formatted and read_turns(c.formatted) for c in chats] == [[("user", "q"), ("assistant", "a")]] * 3 + [None] * 4
    assert len({c.schema for c in chats}) == len(records)
