"""The tree of shared beginnings against one built turn by turn."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F


def _plain(conversations):
    """Rows of the tree of ``conversations`` (id: list of (role, text))."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m != n and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sha256(",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node)))).encode()).hexdigest()
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved, ends))
    return Counter(rows)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: a common first turn, many equal chats, a long one, repeated turns, and one without turns."""
    rng = random.Random(13)
    chats = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "", "é", "so?"])) for _ in range(rng.randint(1, 5))] for c in range(80)}
    chats |= {c: [("user", "hello"), *chats[c - 100]] for c in range(100, 150)}
    chats |= {c: [("user", "same"), ("assistant", "chat")] for c in range(200, 260)}
    return chats | {300: [("user", "again")] * 120, 301: []}


@pytest.mark.parametrize("top_nodes", [1, 40, 1 << 14])
def test_trie_equals_a_plain_one(spark, conversations, top_nodes):
    from roadflow.llm.prefix_trie import prefix_trie

    # Empty roles and texts come as nulls, and one turn of each chat has no number.
    rows = [(c, i or None, role or None, text or None, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns, ids, top_nodes)
    assert Counter(tuple(r) for r in got.collect()) == _plain(conversations)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_turns_with_equal_numbers_have_one_order(spark):
    from roadflow.llm.prefix_trie import prefix_trie

    rows = [(1, 0, "user", "x"), (1, 0, "user", "y"), (2, 0, "user", "y"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    # The second chat repeats a turn; both begin alike up to that.
    assert trie.agg(F.max("n_convs")).first()[0] == 2 and trie.where("depth = 3").count() == 1


def test_queue_gives_messages_in_order_from_memory_and_files():
    from roadflow.llm.prefix_trie import SpillingQueue

    rng = random.Random(1)
    queue, sent = SpillingQueue(most=10), defaultdict(list)
    for _ in range(500):
        key, message = tuple(rng.randint(-3, 3) for _ in range(3)), tuple(rng.randint(0, 9) for _ in range(3))
        queue.push((*key, *message))
        sent[key].append(message)
    assert queue.files > 10
    for key in sorted(sent):
        assert list(queue.pop_for((9, 9, 9))) == []
        assert sorted(queue.pop_for(key)) == sorted(sent[key])
    assert not queue.held and not queue.heads
