"""The tree of all beginnings that conversations share, with totals of each subtree.

A node is a distinct sequence of first turns. What conversations have in common need only be
read once by a model, so each node tells how many conversations pass it and how much text sharing
it and everything below saves.

Totals travel from children to parents by time-forward processing. Nodes are sorted deepest level
first, and each sends its totals to its parent through a priority queue in the same order, so
a parent finds them at the head of the queue when its turn comes. The queue moves to a file what
memory can't hold. Subtrees that few conversations pass are dealt to tasks (shards); the
few nodes above them follow in a second pass, which starts from the totals of the shards' roots.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import materialize

# Nodes above the shards are fewer than this, and a shard's subtree has at most this part of all turns' conversations.
TOP_NODES = 1 << 14
# Messages that a queue keeps in memory.
QUEUED = 1 << 18

NODE = ["depth", "a", "b"]
_MESSAGE = Struct("<6q")


class SpillingQueue:
    """Messages of six whole numbers, smallest first. Beyond ``most`` in memory, they go to a sorted file.

    Files belong to the task alone and vanish with it.
    """

    def __init__(self, most: int = QUEUED) -> None:
        self.most = most
        self.held: list[tuple] = []
        self.heads: list[tuple] = []
        self.files = 0

    def push(self, message: tuple) -> None:
        heappush(self.held, message)
        if len(self.held) > self.most:
            file = tempfile.TemporaryFile()
            for message in sorted(self.held):
                file.write(_MESSAGE.pack(*message))
            file.seek(0)
            self.held, self.files = [], self.files + 1
            self._read(self.files, file)

    def _read(self, number: int, file) -> None:
        packed = file.read(_MESSAGE.size)
        if packed:
            heappush(self.heads, (_MESSAGE.unpack(packed), number, file))
        else:
            file.close()

    def pop_for(self, key: tuple) -> Iterator[tuple]:
        """Take out all messages that begin with ``key``, which must come before all others left."""
        while self.held and self.held[0][:3] == key:
            yield heappop(self.held)[3:]
        while self.heads and self.heads[0][0][:3] == key:
            message, number, file = heappop(self.heads)
            self._read(number, file)
            yield message[3:]


def passed_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes sorted by falling depth, then a and b.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what other shards sent and the node's own
    saving, and go out as those of the whole subtree. Nodes with ``is_root`` send nothing.
    """
    queue = SpillingQueue()
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("depth", "a", "b", "parent_a", "parent_b", "is_root", "n_children", "n_leaves", "saved_tokens")]
        totals = []
        for depth, a, b, parent_a, parent_b, is_root, children, leaves, saved in zip(*columns):
            for one, below, kept in queue.pop_for((-depth, a, b)):
                children, leaves, saved = children + one, leaves + below, saved + kept
            leaves = leaves if children else 1
            totals.append((children, leaves, saved))
            if not is_root:
                queue.push((1 - depth, parent_a, parent_b, 1, leaves, saved))
        for name, values in zip(("n_children", "n_leaves", "saved_tokens"), np.array(totals, np.int64).reshape(-1, 3).T):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values))
        yield batch


def end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the comma-joined ids at each node, from rows sorted by node and id. Holds one batch at a time."""
    last, digest = None, None
    names = [*NODE, "ends_sha256"]
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[name].to_numpy() for name in NODE])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        ids, done = batch["conv_id"].to_pylist(), []
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            key = tuple(keys[:, start].tolist())
            said = ",".join(map(str, ids[start:stop])).encode()
            if key == last:
                digest.update(b"," + said)
                continue
            if last is not None:
                done.append((*last, digest.hexdigest()))
            last, digest = key, sha256(said)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*last, digest.hexdigest())], names)


def _turn_paths(turns: DataFrame) -> DataFrame:
    """For each turn, the node that the conversation reaches with it, its parent, and whether it is the last.

    A node is named by 128 bits: two sums, without carry, of the hashes of its turns and their places. Texts
    themselves aren't shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).alias("bytes"), *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab", 1)))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def with_place(name: str, seed: int) -> Column:
        return F.xxhash64(F.lit(seed), "depth", name).alias(f"own_{name}")

    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("long")).select("*", with_place("a", 3), with_place("b", 4))
    reached = placed.select(
        "conv_id", "turn", "role", "depth", "bytes", "own_a", "own_b",
        F.bit_xor("own_a").over(upto).alias("xa"), F.bit_xor("own_b").over(upto).alias("xb"), F.lead("depth").over(in_order).isNull().alias("is_last"),
    )
    return reached.select(
        "conv_id", "depth", F.col("xa").alias("a"), F.col("xb").alias("b"),
        F.col("xa").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("xb").bitwiseXOR(F.col("own_b")).alias("parent_b"), "bytes", "is_last",
    )


def _in_reverse_levels(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(passed_up, nodes.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top_nodes: int = TOP_NODES) -> DataFrame:
    """One row per distinct beginning of the conversations given as rows (conv_id, turn, role, text).

    ``conversations`` may name further ids (conv_id), of conversations without turns. Turns are in order of their
    number, null first, then role and a hash of the text; repeated rows are repeated turns. Null
    roles and texts are empty. Other columns are ignored, and no conversations give no rows.

    Nodes have conv_id (the smallest that passes them), depth (0: the root, without turns), parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens (UTF-8 bytes that needn't
    be read again in the subtree) and ends_sha256 (of the comma-joined ids that end at the node).
    """
    ids = turns.select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id", F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = ids.groupBy("conv_id").agg(F.min("is_last").alias("is_last")).select("conv_id", *(zero.alias(c) for c in (*NODE, "parent_a", "parent_b")), F.lit(0).alias("bytes"), "is_last")
    paths = materialize(_turn_paths(turns).unionByName(roots))

    # Each path has as many rows as nodes, so fewer than ``top_nodes`` nodes can have more than this.
    most = max(1, paths.count() // top_nodes)
    top = paths.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > most) | (F.col("depth") == 0)).select(*NODE, F.lit(True).alias("is_top"))
    below = paths.join(F.broadcast(top), NODE, "left").withColumn("is_top", F.coalesce("is_top", F.lit(False)))
    # The highest node of a path that isn't at the top is the root of its shard.
    shard = F.min(F.when(~F.col("is_top"), F.struct(*NODE))).over(Window.partitionBy("conv_id"))
    nodes = materialize(
        below.withColumn("shard", shard)
        .groupBy(*NODE, "is_top")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.first(c).alias(c) for c in ("parent_a", "parent_b", "bytes", "shard")))
        .withColumn("is_root", (F.col("depth") == 0) | (~F.col("is_top") & (F.col("shard") == F.struct(*NODE))))
        .select("*", zero.alias("n_children"), zero.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
        .drop("bytes")
    )
    columns = [c for c in nodes.columns if c not in ("shard", "is_top")]
    lower = materialize(_in_reverse_levels(nodes.where(~F.col("is_top")).repartition("shard").select(*columns)))
    sent = lower.where("is_root").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    received = nodes.where("is_top").join(sent, NODE, "left").select(
        *(c for c in columns if c not in ("n_children", "n_leaves", "saved_tokens")),
        F.coalesce("children", zero).alias("n_children"),
        F.coalesce("leaves", zero).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", zero)).alias("saved_tokens"),
    )
    # Fewer than ``top_nodes`` rows, whatever the number of conversations.
    upper = _in_reverse_levels(received.repartition(1))

    ends = paths.where("is_last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(end_digests, "depth long, a long, b long, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        lower.unionByName(upper)
        .join(ends, NODE, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
