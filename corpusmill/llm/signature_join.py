"""Links texts whose sets of word shingles overlap, with signature trees.

Equal shingle sets are one node.  Which nodes can meet at all is found by parts of their sets: the
range of shingle hashes is cut into more parts than two similar sets can have differences, so some
part is the same in both.  Nodes that share one hang below the smallest of them, their root; every
similar pair is below one root.  A part holds several shingles, and those of frequent shingles only
are left out as far as the differences allow, so texts that merely share a phrase or a passage do
not meet, however many there are.

Each root is compared with one child after the other first.  Children that this leaves in
different components form a signature tree: its nodes hold the OR of their members' shingle
bitmaps and the range of their sizes.  The tree is traversed against itself, and two subtrees
are left aside when even the largest overlap that their bitmaps allow is too small, or when they
are linked already.  Pairs that remain are compared shingle by shingle in the same task, which
returns no more links than it needs to join its components.  Bitmaps are sent around first, and
texts only for those that the bitmaps leave.

A root may have any number of children: they are dealt into blocks of at most about ``BLOCK``
texts and ``BLOCK_SHINGLES`` shingles, and two blocks meet in a task of their own, unless both lie
inside one component.

Texts with fewer words than a shingle are one shingle; null and empty texts have none and are
linked with nothing.  Equal rows are linked with each other if they have any words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import ROW_KEY, documents, stored, with_row_key
from corpusmill.llm.components import connected_components
from corpusmill.llm.hashing import mix, shingles, word_hashes, word_runs
from corpusmill.session import spread

BLOCK = 2000
BLOCK_SHINGLES = 1_000_000
LEAF = 32
SLOTS = 1 << 20
LEVELS = 128


def _levels(texts: DataFrame, length: int) -> np.ndarray:
    """How frequent shingles are, in half powers of two, for each of ``SLOTS`` slots of their hashes.

    The table has the same size for any number of texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for b in batches:
            for w in word_hashes(b["text"]):
                np.add.at(counts, _slots(word_runs(w, length)), 1)
        used = np.flatnonzero(counts)
        for part in np.array_split(used, len(used) // 10_000 + 1):
            yield pa.RecordBatch.from_pydict({"slot": part, "n": counts[part]})

    totals = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[totals["slot"].to_numpy()] = (2 * np.log2(totals["n"].to_numpy())).astype(np.uint8)
    return levels


def _slots(items: np.ndarray) -> np.ndarray:
    return (items % np.uint64(SLOTS)).astype(np.int64)


@cache
def _size_bands(percent: int) -> list[int]:
    """Smallest sizes of bands of set sizes; similar sets lie in the same or in neighbouring bands."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(100 * bounds[-1] // percent + 1)
    return bounds


def rarest(items: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Names of parts of a sorted set, of which every similar set has at least one too.

    Sets are cut alike if the smaller one is in the same size band, so each is cut for its own band and the one
    below.  Of the parts that two similar sets have in common, the rarest is never among those left out.
    """
    bounds = _size_bands(percent)
    own = bisect_right(bounds, len(items)) - 1
    hashes = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(items), dtype=np.uint64)))
    rarity = np.concatenate((np.zeros(1, np.int64), np.cumsum(LEVELS - levels[_slots(items)].astype(np.int64))))
    out = []
    for band in range(max(own - 1, 0), own + 1):
        smaller = bounds[band + 1] - 1
        differences = (smaller + 100 * smaller // percent) * (100 - percent) // (100 + percent)
        spare = (differences + 1) // 2
        count = differences + 1 + spare
        starts = np.arange(count, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // count)
        cuts = np.append(np.searchsorted(items, starts), len(items))
        names = mix(hashes[cuts[1:]] - hashes[cuts[:-1]] + mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40)))
        out.append(names[np.lexsort((names, rarity[cuts[1:]] - rarity[cuts[:-1]]))[spare:]])
    return np.concatenate(out)


def _identity(items: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(mix(np.array([np.add.reduce(mix(items)) + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _nodes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingles(w, length) for w in word_hashes(b["text"])]
            yield pa.RecordBatch.from_pydict({
                **{k: b[k] for k in ROW_KEY}, "id": b["id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                "node": pa.array((_identity(s) if len(s) else None for s in sets), pa.int64())})
    return run


def _keys(length: int, percent: int, levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for b in batches:
            keys, nodes = [], {}
            for w in word_hashes(b["text"]):
                s = shingles(w, length)
                if len(s) and (node := _identity(s)) not in seen:
                    seen.add(node)
                    keys.append(rarest(s, levels, percent))
                    nodes[node] = len(keys[-1])
            if keys:
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate(keys).view(np.int64),
                    "node": np.repeat(np.array(list(nodes), np.int64), list(nodes.values()))})
    return run


def _below_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node: each node with the first one of its key."""
    last, root = None, None
    for b in batches:
        key, node = b["key"].to_numpy(), b["node"].to_numpy()
        if not len(key):
            continue
        new = np.concatenate(([last is None or key[0] != last], key[1:] != key[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        roots = np.where(first >= 0, node[first], root if root is not None else 0)
        last, root = key[-1], roots[-1]
        if (other := roots != node).any():
            pairs = np.unique(np.stack((roots[other], node[other])), axis=1)
            yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _similar(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yes = [_alike(shingles(x, length), shingles(y, length), percent)
                   for x, y in zip(word_hashes(b["text_a"]), word_hashes(b["text_b"]), strict=True)]
            yield pa.RecordBatch.from_pydict({"a": b["a"], "b": b["b"], "similar": pa.array(yes, pa.bool_())})
    return run


def _bitmap(items: np.ndarray) -> bytes:
    """The set as bits, at least two for each shingle."""
    width = max(64, 1 << (2 * len(items) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(items % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _signatures(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({
                "node": b["node"], "n": b["n"],
                "bits": pa.array((_bitmap(shingles(w, length)) for w in word_hashes(b["text"])), pa.binary())})
    return run


def _same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows, the wider ones folded to the width of the narrowest."""
    width = min(map(len, bitmaps)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint64).reshape(-1, width), axis=0) for x in bitmaps])


class _Tree:
    """A node over members ``lo`` to ``hi`` of arrays sorted by component and size."""

    def __init__(self, lo: int, hi: int, sizes: np.ndarray, bits: np.ndarray, spare: np.ndarray):
        self.lo, self.hi = lo, hi
        self.kids: list[_Tree] = []
        if hi - lo > LEAF:
            mid = (lo + hi) // 2
            self.kids = [_Tree(lo, mid, sizes, bits, spare), _Tree(mid, hi, sizes, bits, spare)]
            self.bits = self.kids[0].bits | self.kids[1].bits
        else:
            self.bits = np.bitwise_or.reduce(bits[lo:hi], axis=0)
        self.least, self.most, self.spare = sizes[lo:hi].min(), sizes[lo:hi].max(), spare[lo:hi].max()


def _meetings(rows: pa.Table, component: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows that may be similar to others and lie in different components: one, and an array of its partners.

    ``rows`` are sorted by component and size.  The caller may join components on the way.
    """
    bits, sizes = _same_width(rows["bits"].to_pylist()), rows["n"].to_numpy()
    spare = sizes - np.bitwise_count(bits).sum(axis=1).astype(np.int64)

    def may(overlap, total):
        return overlap * (100 + percent) >= percent * total

    stack = [(tree := _Tree(0, len(sizes), sizes, bits, spare), tree)]
    while stack:
        p, q = stack.pop()
        if (component[p.lo:p.hi] == component[q.lo]).all() and (component[q.lo:q.hi] == component[q.lo]).all():
            continue
        shared = int(np.bitwise_count(p.bits & q.bits).sum()) + min(p.spare, q.spare)
        if p is not q and not may(min(p.most, q.most, shared), p.least + q.least):
            continue
        if not p.kids and not q.kids:
            for i in range(p.lo, p.hi):
                lo = max(q.lo, i + 1)
                both = np.bitwise_count(bits[lo:q.hi] & bits[i]).sum(axis=1).astype(np.int64)
                most = np.minimum(np.minimum(sizes[lo:q.hi], sizes[i]), both + np.minimum(spare[lo:q.hi], spare[i]))
                yes = may(most, sizes[lo:q.hi] + sizes[i]) & (component[lo:q.hi] != component[i])
                if yes.any():
                    yield i, lo + np.flatnonzero(yes)
        elif p is q:
            stack += [(p.kids[0], p.kids[0]), (p.kids[0], p.kids[1]), (p.kids[1], p.kids[1])]
        elif p.kids and (not q.kids or p.hi - p.lo >= q.hi - q.lo):
            stack += [(k, q) for k in p.kids]
        else:
            stack += [(p, k) for k in q.kids]


def _by_component(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    rows = rows.sort_by([("root", "ascending"), ("n", "ascending"), ("node", "ascending")])
    return rows, np.unique(rows["root"].to_numpy(), return_inverse=True)[1]


def _possible(percent: int):
    """The members of one pair of blocks whose bitmaps allow a link to another component."""
    def run(rows: pa.Table) -> pa.Table:
        rows, component = _by_component(rows)
        found = np.zeros(len(rows), bool)
        for i, partners in _meetings(rows, component, percent):
            found[i] = found[partners] = True
        return rows.filter(pa.array(found)).select(["family", "first", "second", "node", "root", "n", "bits"])
    return run


def _tree_links(length: int, percent: int):
    """Links that join the components of one pair of blocks."""
    def run(rows: pa.Table) -> pa.Table:
        rows, component = _by_component(rows)
        sets, nodes = [shingles(w, length) for w in word_hashes(rows["text"].combine_chunks())], rows["node"].to_numpy()
        links: list[tuple[int, int]] = []
        for i, partners in _meetings(rows, component, percent):
            for j in partners:
                if component[i] != component[j] and _alike(sets[i], sets[j], percent):
                    links.append((nodes[i], nodes[j]))
                    component[component == component[j]] = component[i]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def link_similar(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: row key, id, n_shingles, component_id, the smallest id reachable by links, and
    ``group``, which tells components apart where ids are repeated or null; texts without words have none.
    """
    texts = with_row_key(spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "id", "text")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(texts.mapInArrow(_nodes(length), f"_k1 long, _k2 long, id {id_type}, n_shingles long, node long"),
                  "shingle-sets")
    keys = texts.select("text").mapInArrow(_keys(length, percent, _levels(texts, length)), "key long, node long")
    pairs = stored(keys.repartition("key").sortWithinPartitions("key", "node")
                   .mapInArrow(_below_roots, "a long, b long").distinct(), "signature-roots")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.min(F.struct(*ROW_KEY)).alias("k"), F.first("n_shingles").alias("n")).select("node", "n", "k.*"), "shingle-nodes")

    families = stored(pairs.select(F.col("a").alias("family"), F.explode(F.array("a", "b")).alias("node")).distinct(),
                      "signature-families")
    # The texts that may be compared are picked out once; all later joins move these few only.
    chosen = stored(nodes.join(families.select("node").distinct(), "node"), "paired-nodes")
    paired = stored(_marked(texts, chosen).filter("marked").join(chosen, ROW_KEY).dropDuplicates(ROW_KEY).select("node", "n", "text"), "paired-texts")
    text_of = paired.select("node", "text")

    # Most copies are linked with their first root, whatever their number; the trees need not join them.
    sized = pairs.join(nodes.select(F.col("node").alias("a"), F.col("n").alias("na")), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("n").alias("nb")), "b").filter(
        100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    first = stored(sized.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first-roots")
    links = stored(first.join(text_of.toDF("a", "text_a"), "a").join(text_of.toDF("b", "text_b"), "b")
                   .select("a", "b", "text_a", "text_b")
                   .mapInArrow(_similar(length, percent), "a long, b long, similar boolean")
                   .filter("similar").select("a", "b"), "root-links")

    split = stored(_split_families(families, connected_components(links)), "split-families")
    split = stored(_needed(split, families, pairs, first), "tree-families")
    signatures = stored(paired.mapInArrow(_signatures(length), "node long, n long, bits binary"), "signatures")
    blocks = ["family", "first", "second"]
    possible = stored(
        _block_pairs(split.join(nodes.select("node", "n"), "node")).join(signatures, "node").groupBy(*blocks).applyInArrow(
            _possible(percent), "family long, first string, second string, node long, root long, n long, bits binary"),
        "possible-links")
    within = stored(possible.join(text_of, "node").groupBy(*blocks)
                    .applyInArrow(_tree_links(length, percent), "a long, b long"), "tree-links")
    roots = connected_components(links.unionByName(within))

    named = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = stored(named.filter("node is not null").groupBy("root").agg(F.min("id").alias("lowest")), "component-names")
    return named.join(lowest, "root", "left").select(
        *ROW_KEY, F.col("id").alias(id_col), "n_shingles", F.coalesce("lowest", "id").alias("component_id"),
        F.col("root").alias("group"))


def keep_representatives(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of linked texts, that with the smallest id, and of equal rows one."""
    linked = stored(link_similar(docs, length, percent, id_col, text_col).select(*ROW_KEY, id_col, "n_shingles", "group"),
                    "linked-rows")
    chosen = linked.filter("n_shingles > 0").groupBy("group").agg(
        F.min(F.struct(id_col, *ROW_KEY)).alias("c")).select(*[f"c.{k}" for k in ROW_KEY])
    kept = stored(chosen.unionByName(linked.filter("n_shingles = 0").select(*ROW_KEY)).distinct(), "kept-rows")
    # Only rows that go, or have an equal row, are looked at; all others stay where they are.
    doubtful = linked.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n")).join(
        kept.withColumn("kept", F.lit(True)), ROW_KEY, "left").filter("n > 1 or kept is null")
    rows = _marked(with_row_key(docs, id_col, text_col), doubtful)
    several = rows.filter("marked").join(kept, ROW_KEY).dropDuplicates(ROW_KEY)
    return rows.filter("not marked").unionByName(several).drop(*ROW_KEY, "marked")


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds ``marked``, true for all rows whose key is among ``keys`` and for few others.

    The keys are sent around as a bitmap of at most ``SLOTS`` words of 64 bits, so that texts need no shuffle to be told apart.
    """
    word, bit = F.expr(f"pmod(shiftright(_k1, 6), {SLOTS})"), F.expr("shiftleft(1L, cast(pmod(_k1, 64) as int))")
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
            .withColumn("marked", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits"))


def _split_families(families: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (family, node, root) of the families that lie in more than one component."""
    placed = families.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("family").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x < y")
    return placed.join(several.select("family"), "family")


def _needed(split: DataFrame, families: DataFrame, pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Members of ``split`` without the families that can add no link.

    These lie wholly inside the family of their root's own root, or are one pair that was compared.
    """
    above = pairs.groupBy(F.col("b").alias("family")).agg(F.min("a").alias("above"))
    inside = families.select(F.col("family").alias("above"), "node", F.lit(True).alias("inside"))
    known = compared.select(F.col("a").alias("family"), F.col("b").alias("node"), F.lit(True).alias("known"))
    needed = (split.join(above, "family", "left").join(inside, ["above", "node"], "left")
              .join(known, ["family", "node"], "left").groupBy("family")
              .agg(F.count("node").alias("members"), F.count("inside").alias("inside"), F.count("known").alias("known"))
              .filter("inside < members and (members > 2 or known = 0)"))
    return split.join(needed.select("family"), "family", "left_semi")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks that its block is part of.

    Large components fill blocks of their own, small ones share blocks.
    """
    weights = members.groupBy("family", "root").agg(
        F.greatest(F.count("node") / BLOCK, F.sum("n") / BLOCK_SHINGLES).alias("weight"))
    small = weights.filter("weight < 1").groupBy("family").agg(F.sum("weight").alias("rest"))
    sized = members.join(weights, ["family", "root"]).join(small, "family", "left")
    own = F.concat_ws(":", F.col("root"), F.pmod(F.xxhash64("node"), F.ceil("weight")))
    shared = F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("root"), F.ceil("rest")))
    pure = F.col("weight") >= 1
    placed = sized.select("family", "node", "root", F.when(pure, own).otherwise(shared).alias("block"),
                          F.when(pure, F.col("root")).alias("pure"))
    blocks = placed.select("family", "block", "pure").distinct()
    first, second = blocks.toDF("family", "first", "p"), blocks.toDF("family", "second", "q")
    pairs = first.join(second, "family").filter(
        (F.col("first") <= F.col("second")) & ~(F.coalesce(F.col("p") == F.col("q"), F.lit(False))))
    meets = pairs.select("family", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return placed.join(meets, ["family", "block"]).select("family", "first", "second", "node", "root")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return link_similar(documents(spark, data_dir), length=4, percent=85).drop(*ROW_KEY, "group")
