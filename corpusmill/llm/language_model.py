"""Scores texts with a weighted backoff automaton learned from the corpus.

The states are words, and one state without history.  A word's state has
arcs for the words seen after it, and a failure arc to the state without history, whose weight
falls with the number of times the word was seen.  That state has an arc for every known word,
and one for any other.  A text is traversed once from left to right.

Words and pairs of neighbouring words are counted over all training texts, whatever their number.
The probabilities of a state add up to 1 at most.

The model is never gathered.  Texts are stored in blocks.  Each block sends the hashes of its words
and pairs with their counts to buckets by hash, where they are added up, and gets back the totals in
the order of its hashes, which it works out again.

Texts are lower-cased in ASCII; words are split at ASCII white space and each text ends with an
end token.  Null and empty texts hold that token alone.  Equal rows are scored each, and all
count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents, stored
from corpusmill.llm.hashing import word_hashes, word_runs
from corpusmill.session import spread

#: Occurrences of a word that weigh as much as what is known of words in general.
PRIOR = 1000.0
BLOCK_ROWS = 3000
BASE_WEIGHT = 0.1
#: A bucket holds about as many keys as so many blocks, at any input size.
BLOCKS_PER_BUCKET = 2
MIN_BUCKETS = 64
END = np.uint64(2)
ONE = np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a batch, and the number of tokens of each text."""
    each = [np.append(w, END) for w in word_hashes(texts)]
    return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))


def _by_block(b: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    block = b["block"].to_numpy()
    edges = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        if hi > lo:
            yield int(block[lo]), b.slice(lo, hi - lo)


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, which are even, of the pairs, which are odd, and the places of the pairs' last words."""
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes) - sizes] = False
    last = np.flatnonzero(inside)
    pairs = word_runs(tokens, 2)[last - 1] if len(last) else tokens[:0]
    return tokens & ~ONE, pairs | ONE, last


def _counted(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Tokens of each text, sorted keys, their numbers in the training texts, which may be 0, and where each key stands."""
    tokens, sizes = _tokens(batch["text"])
    words, pairs, last = _keys(tokens, sizes)
    training = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), sizes)
    keys, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    counts = np.bincount(at, np.concatenate((training, training[last])), len(keys)).astype(np.int64)
    return sizes, keys, counts, at, last


def _packed(keys: np.ndarray) -> bytes:
    """Differences of sorted keys, with equal bytes of all next to each other, so that they compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(),
                     dtype=np.uint64)


def _narrowed(numbers: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs, with equal bytes of all next to each other."""
    width = np.min_scalar_type(numbers.max())
    return numbers.astype(width).view(np.uint8).reshape(-1, width.itemsize).T.tobytes()


def _widened(data: bytes, size: int) -> np.ndarray:
    columns = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, size).T)
    return columns.view(f"u{columns.shape[1]}").ravel().astype(np.int64)


def _count(buckets: int):
    """Keys and counts of every block, cut into ranges of keys."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, rows in _by_block(b):
                _, keys, counts, *_ = _counted(rows)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                out = [(k, block, _packed(keys[lo:hi]), _narrowed(counts[lo:hi]))
                       for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if hi > lo]
                yield pa.RecordBatch.from_pydict(dict(zip(("bucket", "block", "keys", "counts"), zip(*out, strict=True),
                                                          strict=True)))
    return run


def _add_up(bucket: pa.Table) -> pa.Table:
    """For each block the totals of its keys, in their order; the first row has the numbers of training words."""
    parts = [_unpacked(k) for k in bucket["keys"].to_pylist()]
    sizes = [len(p) for p in parts]
    counts = np.concatenate([_widened(c, n) for c, n in zip(bucket["counts"].to_pylist(), sizes, strict=True)])
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(at, counts, len(keys)).astype(np.int64)
    words = totals[keys & ONE == 0]
    rest = [0] * (len(parts) - 1)
    return pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "size": pa.array(sizes, pa.int64()),
                     "totals": pa.array([_narrowed(totals[p]) for p in np.split(at, np.cumsum(sizes)[:-1])], pa.binary()),
                     "tokens": [int(words.sum()), *rest], "words": [int((words > 0).sum()), *rest]})


def _score(n: int, v: int):
    """Scores one block with the totals of its keys."""
    def run(rows: pa.Table, model: pa.Table) -> pa.Table:
        batch = pa.RecordBatch.from_arrays([rows[c].combine_chunks() for c in rows.column_names], rows.column_names)
        sizes, _, _, at, last = _counted(batch)
        # Buckets are ranges of keys, so in their order the totals stand as the keys do.
        model = model.sort_by("bucket")
        totals = np.concatenate([_widened(t, n) for t, n in zip(model["totals"].to_pylist(), model["size"].to_pylist(), strict=True)])
        first = np.cumsum(sizes) - sizes
        count, seen = np.split(totals[at].astype(float), [int(sizes.sum())])
        base = np.log10((count + BASE_WEIGHT) / (n + BASE_WEIGHT * (v + 1)))
        score = base.copy()
        score[last] = np.log10((seen + PRIOR * 10**base[last]) / (count[last - 1] + PRIOR))
        return pa.table({
            "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
            "train_tokens": np.full(len(sizes), n), "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(score, first)})
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learns from the texts whose id has a CRC-32 not divisible by 10 and scores all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-0.1 word counts) and
    score, both log10 probabilities.  A null id belongs to the training texts.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))
    number = F.monotonically_increasing_id()
    # The id's upper bits are the partition, the lower ones the row in it.
    block = F.shiftright(number, 33) * (1 << 20) + F.floor(number.bitwiseAND(F.lit((1 << 33) - 1)) / BLOCK_ROWS)
    texts = stored(spread(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), held_out.alias("held_out")))
                   .withColumn("block", block.cast("long")), "text-blocks")
    buckets = max(MIN_BUCKETS, texts.select("block").distinct().count() // BLOCKS_PER_BUCKET)
    counts = texts.mapInArrow(_count(buckets), "bucket long, block long, keys binary, counts binary")
    model = stored(counts.groupBy("bucket").applyInArrow(
        _add_up, "bucket long, block long, size long, totals binary, tokens long, words long"), "word-and-pair-totals")
    n, v = model.agg(F.sum("tokens"), F.sum("words")).first()
    score = _score(n or 1, v or 0)
    return texts.groupBy("block").cogroup(model.select("bucket", "block", "size", "totals").groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the others."""
    return score_texts(documents(spark, data_dir))
