"""Finds the beginnings that conversations share, as a trie over their turns.

A node stands for one sequence of first turns; its members are the conversations that begin with it.
Training on a shared beginning once instead of once per member saves tokens.

Conversations are taken in blocks of neighbouring ids.  A block is indexed vertically: each pair of
position and turn has a bitmap of the conversations that hold this turn there.  A node's children
are its own bitmap intersected with those of the turns that follow, so that one depth-first walk
finds all nodes of the block with their members and the conversations that end there.  Nodes of
different blocks are the same if their turns are, and are merged by a 128-bit hash of these.

No text is shuffled and no group is gathered: a node of many conversations is one row in each block.
What a subtree sums up is counted once, in the block of each node's smallest member.  The turns of
one conversation are handled together.

Turns are ordered by ``turn`` with null first, and equal ones by a hash of their content.  A null
role or text counts as empty.  Rows without a conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.columns import count_blank_words, stored
from corpusmill.llm.hashing import mix
from corpusmill.session import spread

BLOCK_CONVERSATIONS = 2048
BLOCK_TURNS = 1 << 20
NODE = ["k1", "k2"]
PARENT = ["p1", "p2"]
NODES = ("block long, at long, last long, k1 long, k2 long, p1 long, p2 long, depth long, n long, first long, words long, "
         "ends string")


def turn_rows(turns: DataFrame, ids: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns without their text: (conv_id, turn, t1, t2, words), and one row with null hashes for each of ``ids``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = spread(turns.filter(F.col(conv_col).isNotNull())).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("t1"),
        F.xxhash64(text, role, F.lit(1)).alias("t2"), count_blank_words(F.col(text_col)).alias("words"))
    if ids is not None:
        rows = rows.unionByName(ids.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    return rows


class Block:
    """Consecutive conversations, each with its turns in order."""

    def __init__(self, conv: np.ndarray, is_turn: np.ndarray, t1: np.ndarray, t2: np.ndarray, words: np.ndarray):
        self.ids, number = np.unique(conv, return_inverse=True)
        number, self.t1, self.t2, self.words = (x[is_turn] for x in (number, t1, t2, words))
        self.starts = np.searchsorted(number, np.arange(len(self.ids) + 1))
        self.position = np.arange(len(number)) - self.starts[number]
        self.number = number
        self.lengths = np.diff(self.starts)

    def prefix_keys(self, turn: np.ndarray) -> np.ndarray:
        """A hash of each turn and all before it: sums of hashes that depend on the position."""
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(turn + mix(self.position.astype(np.uint64) + np.uint64(1))), dtype=np.uint64)))
        return sums[1:] - sums[self.starts[self.number]]

    def walk(self) -> Iterator[tuple[int, int, int, int]]:
        """(parent, depth, members, members that end here) of every node, parents first; members are bitmaps."""
        turns = list(zip(self.position.tolist(), self.t1.tolist(), self.t2.tolist()))
        holders: dict[tuple, int] = defaultdict(int)
        for conversation, turn in zip(self.number.tolist(), turns):
            holders[turn] |= 1 << conversation
        longer = [0] * (int(self.lengths.max()) + 1)
        for conversation, position in zip(self.number.tolist(), self.position.tolist()):
            longer[position] |= 1 << conversation

        starts, stack, count = self.starts.tolist(), [((1 << len(self.ids)) - 1, 0, -1)], 0
        while stack:
            members, depth, parent = stack.pop()
            going = members & longer[depth]
            yield parent, depth, members, members ^ going
            while going:
                some = (going & -going).bit_length() - 1
                child = members & holders[turns[starts[some] + depth]]
                going ^= child
                stack.append((child, depth + 1, count))
            count += 1

    def nodes(self) -> pa.RecordBatch:
        """The block's part of the trie; the subtree of node ``at`` are the nodes from there to ``last``."""
        parent, depth, size, first, ends = [], [], [], [], []
        ids = self.ids.tolist()
        for up, level, members, ended in self.walk():
            parent.append(up)
            depth.append(level)
            size.append(members.bit_count())
            first.append((members & -members).bit_length() - 1)
            ends.append(",".join(str(ids[i]) for i in set_bits(ended)) if ended else None)
        last = list(range(len(parent)))
        for at in range(len(parent) - 1, 0, -1):
            last[parent[at]] = max(last[parent[at]], last[at])

        parent, depth, first = np.array(parent), np.array(depth), np.array(first)
        row = self.starts[first] + depth
        of = lambda values: np.concatenate((np.zeros(1, values.dtype), values))[np.where(depth > 0, row, 0)]
        keys = [of(self.prefix_keys(t)).view(np.int64) for t in (self.t1, self.t2)]
        columns = [np.full(len(depth), self.ids[0]), np.arange(len(depth)), np.array(last), *keys, *(k[parent] for k in keys),
                   depth, np.array(size), self.ids[first], of(self.words), pa.array(ends, pa.string())]
        nulls = depth == 0
        return pa.RecordBatch.from_arrays([pa.array(c, mask=nulls) if i in (5, 6) else pa.array(c) for i, c in enumerate(columns)],
                                          names=[c.strip().split(" ")[0] for c in NODES.split(",")])


def set_bits(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Cuts rows in order of their conversation into blocks of whole conversations."""
    held: list[tuple] = []

    def cut(final: bool) -> Iterator[Block]:
        columns = [np.concatenate(c) for c in zip(*held)]
        conv = columns[0]
        edges = np.concatenate(([0], np.flatnonzero(conv[1:] != conv[:-1]) + 1, [len(conv)]))
        whole = len(edges) - (1 if final else 2)
        i = 0
        while i < whole:
            fits = int(np.searchsorted(edges, edges[i] + BLOCK_TURNS, "right")) - 1
            j = max(i + 1, min(i + BLOCK_CONVERSATIONS, fits, whole))
            yield Block(*(c[edges[i]:edges[j]] for c in columns))
            i = j
        held[:] = [tuple(c[edges[whole]:] for c in columns)]

    size = 0
    for batch in batches:
        numbers = lambda c: batch[c].fill_null(0).to_numpy()
        held.append((numbers("conv_id"), batch["t1"].is_valid().to_numpy(zero_copy_only=False),
                     numbers("t1").view(np.uint64), numbers("t2").view(np.uint64), numbers("words")))
        size += len(batch)
        if size >= 2 * BLOCK_TURNS:
            yield from cut(False)
            size = 0
    if held:
        yield from cut(True)


def block_nodes(rows: DataFrame) -> DataFrame:
    """The nodes of every block of conversations."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.nodes() for block in blocks(batches))

    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "t1", "t2")
    return ordered.select("conv_id", "t1", "t2", "words").mapInArrow(build, NODES)


def end_digests(nodes: DataFrame) -> DataFrame:
    """SHA-256 of each node's list of conversations that end there, read in order of the blocks."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []
        for batch in batches:
            for *key, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), r)) for r in out])
                out = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, state.hexdigest())))])

    return (nodes.filter(F.col("ends").isNotNull()).repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .select(*NODE, "ends").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Adds up ``values`` over the subtree of every node, block by block and then over the blocks."""
    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        last = table["last"].to_numpy()
        columns = [table[c] for c in NODE]
        for name in values:
            sums = np.concatenate(([0], np.cumsum(table[name].to_numpy())))
            columns.append(pa.array(sums[last + 1] - sums[:-1]))
        return pa.table(columns, names=[*NODE, *values])

    parts = nodes.select("block", "at", "last", *NODE, *values).groupBy("block").applyInArrow(
        add, ", ".join(f"{c} long" for c in [*NODE, *values]))
    return parts.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in values))


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every beginning that some conversation has, the empty one included.

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node; ``parent_conv_id`` is
    that of the node one turn up.  ``saved_tokens`` are the words that need no second training within
    the subtree.  ``ends_sha256`` digests the ids of conversations that end at the node.  ``ids`` may
    name conversations that have no turns; they end at the root.
    """
    rows = stored(turn_rows(turns, ids, conv_col, turn_col, role_col, text_col), "turn-hashes")
    parts = stored(block_nodes(rows), "block-nodes")
    nodes = parts.groupBy(*NODE).agg(
        F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])

    # A node counts in one block only, that of its smallest member.
    counts = F.col("first") == F.col("conv_id")
    valued = parts.select("block", "at", "last", *NODE, "first").join(
        nodes.select(*NODE, "conv_id", "n_convs", "n_children", F.col("words").alias("w")), NODE).withColumns({
            "n_leaves": (counts & (F.col("n_children") == 0)).cast("long"),
            "saved_tokens": F.when(counts, (F.col("n_convs") - 1) * F.col("w")).otherwise(0)})
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = (nodes.join(subtree_sums(valued, ["n_leaves", "saved_tokens"]), NODE)
           .join(end_digests(parts), NODE, "left").join(parents, PARENT, "left"))
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
