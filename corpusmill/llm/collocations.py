"""Finds phrases of two to four words that occur together more often than their parts suggest.

The miner works on relations of occurrences, sorted by text and position.  It counts phrases of one
length, keeps the occurrences of the frequent ones, and joins each with its neighbour one position
on: two phrases of n words that overlap in n - 1 make one of n + 1.  As no phrase is more frequent
than its parts, nothing else can be frequent.

A relation is stored with one row per text.  Its array holds the key of the phrase that begins at
each position, or 0 where none does or a piece of text ends.  So a neighbour is the next element,
and occurrences never leave their text's row: only counts are shuffled, summed per task before.
The frequent phrases reach the tasks as a bitmap of fixed size.  It may let others pass, which costs
time only, since their counts are compared again.

Words are lower-cased from A to Z and do not hold blanks or tabs; pieces end at ``.,;:!?`` and line
ends.  Phrases are counted per language; a null language counts as ``und``, a null text as empty.
Repeated rows count as often as they occur.  Keys are 64-bit hashes of language and words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents, stored
from corpusmill.llm.hashing import CHUNK_BYTES, mix, span_hashes
from corpusmill.session import spread, work_dir

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
FILTER_BITS = 25
BLOCK_WORDS = 1 << 21
SLICE_WORDS = 1 << 19
SCALE = 2_000_000

_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x09, 0x20]] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _END

PAIRS = "left long, right long, n long"
_PAIR_SCHEMA = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, offsets) of runs of texts of about ``CHUNK_BYTES``."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number, piece number) of every word of some texts that lie end to end."""
    kind = _KINDS[data]
    word = np.concatenate(([False], kind == _WORD, [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    text = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, text, np.cumsum(kind == _END)[starts] + text


def _keys(chunk: tuple, lang_keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of a chunk's words within their language, and what ``find_words`` says of them."""
    first, _, data, offsets = chunk
    if not len(data):
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    starts, ends, text, piece = find_words(data, offsets)
    keys = mix(span_hashes(data, starts, ends) + lang_keys[first + text])
    return np.maximum(keys, np.uint64(1)), starts, ends, text, piece


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, key, n) of every word in ``docs(lang, lang_key, text)``."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            langs, lang_keys = batch["lang"], batch["lang_key"].to_numpy().view(np.uint64)
            for chunk in _chunks(batch["text"]):
                keys, starts, ends, text, _ = _keys(chunk, lang_keys)
                data = chunk[2].tobytes().lower()
                for key, at, n in zip(*(x.tolist() for x in np.unique(keys, return_index=True, return_counts=True))):
                    if key in found:
                        found[key][2] += n
                    else:
                        found[key] = [langs[chunk[0] + int(text[at])].as_py(), data[starts[at]:ends[at]].decode(), n]
                if len(found) > BLOCK_WORDS // 8:
                    yield table(found)
                    found = {}
        if found:
            yield table(found)

    def table(found: dict[int, list]) -> pa.RecordBatch:
        lang, word, n = zip(*found.values())
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(
            np.fromiter(found, np.uint64, len(found)).view(np.int64)), pa.array(n, pa.int64())], schema=schema)

    return docs.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("n"))


def frequent_filter(frequent: DataFrame) -> Broadcast:
    """A bitmap of fixed size with the low bits of every frequent key."""
    low = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = frequent.select(F.shiftright(low, 6).cast("int").alias("i"), F.expr(
        "shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy("i").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["i"].to_numpy()] = rows["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _pass(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """The keys with 0 in place of those that the filter rules out."""
    low = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return np.where(bitmap[low >> 3] >> (low & 7).astype(np.uint8) & 1, keys, np.uint64(0))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their overlapping halves; 0 where a half is missing."""
    both = (left != 0) & (right != 0)
    return np.where(both, np.maximum(mix(mix(left) + right), np.uint64(1)), np.uint64(0))


def _slices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Bounded parts of a relation with their place; each begins with the last element of the one before."""
    for at in range(0, max(len(keys) - 1, 0), SLICE_WORDS):
        yield at, keys[at:at + SLICE_WORDS + 1]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]].view(np.uint64), offsets - offsets[0]


def _rows(keys: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64)))], names=["keys"])


def _store_relation(df: DataFrame, make: Callable, length: int) -> DataFrame:
    path = work_dir(df.sparkSession, f"phrases-of-{length}")
    # Frequent keys repeat, so that a dictionary holds them in a few bits each.
    df.mapInArrow(make, "keys array<long>").write.option("parquet.dictionary.page.size", 1 << 23).option(
        "compression", "zstd").parquet(path)
    return df.sparkSession.read.schema("keys array<long>").parquet(path)


def word_relation(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The occurrences of frequent words: per text an array by position, with 0 after each piece."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_keys = batch["lang_key"].to_numpy().view(np.uint64)
            for chunk in _chunks(batch["text"]):
                keys, _, _, text, piece = _keys(chunk, lang_keys)
                if len(keys):
                    gaps = np.concatenate(([0], np.cumsum(piece[1:] != piece[:-1])))
                    out = np.zeros(len(keys) + gaps[-1] + 1, np.uint64)
                    out[np.arange(len(keys)) + gaps] = _pass(keys, frequent.value)
                    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))
                    yield _rows(out, np.concatenate(([0], last + gaps[last] + 2)))

    return _store_relation(docs, occurrences, 1)


def longer_relation(relation: DataFrame, frequent: Broadcast, length: int) -> DataFrame:
    """Joins neighbouring occurrences and keeps those of frequent phrases."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = _flat(batch["keys"])
            longer = np.zeros(len(keys), np.uint64)
            for at, part in _slices(keys):
                longer[at:at + len(part) - 1] = _pass(pair_keys(part[:-1], part[1:]), frequent.value)
            if longer.any():
                yield _rows(longer, offsets)

    return _store_relation(relation, extend, length)


def count_pairs(relation: DataFrame) -> DataFrame:
    """(left, right, n): how often two phrases stand one position apart."""

    def total(blocks: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(blocks)
        known, number = np.unique(keys, return_inverse=True)
        number = number.astype(np.uint64)
        both = (keys[:-1] != 0) & (keys[1:] != 0)
        pairs, n = np.unique((number[:-1][both] << np.uint64(32)) | number[1:][both], return_counts=True)
        # In order of the left half, which repeats and so takes little room in the shuffle.
        columns = known[pairs >> np.uint64(32)], known[pairs & np.uint64(0xFFFFFFFF)], n
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], schema=_PAIR_SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, part in _slices(_flat(batch["keys"])[0]):
                # The zero keeps parts of one text from meeting a second time.
                held += [part, np.zeros(1, np.uint64)]
                size += len(part)
                if size > BLOCK_WORDS:
                    yield total(held)
                    held, size = [], 0
        if size:
            yield total(held)

    return relation.mapInArrow(count, PAIRS).groupBy("left", "right").agg(F.sum("n").alias("n"))


def with_key(pairs: DataFrame) -> DataFrame:
    """Adds the phrase's own key to (left, right, n)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pair_keys(*(batch[c].to_numpy().view(np.uint64) for c in ("left", "right")))
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    return pairs.mapInArrow(add, f"{PAIRS}, key long")


def _described(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with their text and the counts of every beginning and ending, from their halves."""
    left = parts.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("first_words"), F.col("a").alias("left_n"), "heads")
    right = parts.select(F.col("key").alias("right"), "last", F.col("a").alias("right_n"), "tails")
    return pairs.join(left, "left").join(right, "right").select(
        "key", "lang", F.concat_ws(" ", "first_words", "last").alias("phrase"), "last", F.col("n").alias("a"),
        F.array_append("heads", F.col("left_n")).alias("heads"), F.array_prepend("tails", F.col("right_n")).alias("tails"),
        "left", "left_n", "right", "right_n")


def _without_parts(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Leaves out phrases that occur four times in five within one longer phrase.

    One word more is enough to look at: what lies between two phrases is as frequent as the longer one.
    """
    halves = F.explode(F.array(*[F.struct(F.col(c).alias("key"), F.col(f"{c}_n").alias("n")) for c in ("left", "right")]))
    covered = longer.select("a", halves.alias("h")).filter(F.col("a") * 5 >= F.col("h.n") * 4).select("h.key").distinct()
    return phrases.join(covered, "key", "left_anti")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score, and ``n``
    all words of the language.  Equal scores are ordered by ``a`` and then by the phrase.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    docs = spread(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.coalesce(text_col, F.lit("")).alias("text")))
    words = stored(count_words(docs), "words")
    frequent = words.filter(F.col("n") >= min_count)
    none = F.array().cast("array<long>")
    parts = frequent.select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("n").alias("a"),
                            none.alias("heads"), none.alias("tails"))
    relation, found = word_relation(docs, frequent_filter(frequent)), []
    for length in range(2, MAX_WORDS + 1):
        pairs = stored(with_key(count_pairs(relation).filter(F.col("n") >= min_count)), "frequent-phrases")
        if length < MAX_WORDS:
            relation = longer_relation(relation, frequent_filter(pairs), length)
        parts = stored(_described(pairs, parts), "described-phrases")
        found.append(parts)

    kept = found[-1]
    for shorter, longer in zip(found, found[1:]):
        kept = kept.unionByName(_without_parts(shorter, longer))
    return _ranked(kept, words.groupBy("lang").agg(F.sum("n").alias("n")), top)


def _ranked(phrases: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    # Decimals, since the scaled count may exceed 64 bits.
    cuts = F.expr(f"""array_min(transform(heads, (l, k) -> struct(
        cast({SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + tails[k] as decimal(19, 0)) as score,
        k as k, l as l, tails[k] as r)))""")
    scored = phrases.select("lang", "phrase", "a", cuts.alias("c")).select("lang", "phrase", "a", "c.l", "c.r", "c.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language's phrases are first ranked in many parts, so that one task gets few of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("_part", part).withColumn("_r", F.row_number().over(W.partitionBy("lang", "_part").orderBy(*order)))
    ranked = best.filter(F.col("_r") <= top).withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of ``documents``."""
    return mine_phrases(documents(spark, data_dir))
