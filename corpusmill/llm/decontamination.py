"""Finds benchmark passages in documents by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``SPAN`` neighbouring hashes only the
smallest is kept.  Two texts that share ``WINDOW`` consecutive words share all hashes of
that window and so its smallest one: joining the kept hashes misses no shared window.
Each hit is then extended to the windows around it, which are compared word by word.

Items with fewer words than a window are one window of their own; they are located through
their smallest word hash.

Nulls count as texts without words.  Repeated items count once, by id; items without an id
cover words but are not listed.  Repeated documents each get the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import ROW_KEY, documents, let, plain_words, stored, with_row_key
from corpusmill.session import spread
from corpusmill.sources.tables import read_table

WINDOW = 13
GRAM = 5
SPAN = WINDOW - GRAM + 1
HIT_BUCKETS = 1 << 20


def _combined(values: Column, step: int, how) -> Column:
    return F.transform(values, lambda x, i: how(x, F.get(values, i + step)))


def window_minima(words: Column) -> Column:
    """For each window of 13 words the smallest hash of its nine 5-grams; empty for shorter texts."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = let(hashes, lambda h: F.transform(
        h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, GRAM)])))
    # Minima over 2, 4, 8 and then 9 neighbours.
    minima = reduce(lambda a, step: let(a, lambda v: _combined(v, step, F.least)), (1, 2, 4, 1), grams)
    return let(minima, lambda m: F.slice(m, F.lit(1), F.greatest(F.size(m) - (WINDOW - 1), F.lit(0))))


def seeds(words: Column) -> Column:
    """(hash, first window) wherever the minimum changes, and at least once in nine windows."""
    return let(window_minima(words), lambda m: F.filter(
        F.transform(m, lambda x, i: F.when(
            (i % SPAN == 0) | (x != F.get(m, i - 1)), F.struct(x.alias("seed"), i.alias("start")))),
        lambda s: s.isNotNull()))


def _windows(items: DataFrame, item_col: str) -> DataFrame:
    """Distinct (window text, item)."""
    n = F.size("_w")
    starts = F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1)))
    return items.select(F.col(item_col).alias("_item"), F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("_w", i, WINDOW), " "))).alias("_window")).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id") -> DataFrame:
    """Per row of ``docs``: row key, id, n_words, n_hit (words inside shared windows), items (sorted ids), contaminated.

    A document counts as contaminated when at least 5 % of its words are hit.
    """
    items = items.select(item_col, plain_words(F.col("text")).alias("_w")).filter(F.size("_w") > 0)
    windows = stored(_windows(items, item_col), "benchmark-windows")
    long_seeds = stored(items.select(F.explode(F.array_distinct(
        window_minima(F.col("_w")))).alias("seed")).distinct(), "benchmark-seeds")
    short = items.filter(F.size("_w") < WINDOW).select(F.size("_w").alias("length"), F.transform(
        "_w", lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("at"))).alias("_h"))
    short_seeds = stored(short.select(F.array_min("_h").alias("m"), "length").select(
        F.col("m.h").alias("seed"), F.col("m.at").alias("at"), "length").distinct(), "benchmark-short-seeds")

    keyed = with_row_key(spread(docs.select(id_col, text_col)), id_col, text_col)
    worded = keyed.select(*ROW_KEY, plain_words(F.col(text_col)).alias("_w"))
    long_hits = (worded.select(*ROW_KEY, F.inline(seeds(F.col("_w")))).join(long_seeds, "seed")
                 .select(*ROW_KEY, F.explode(F.sequence(F.col("start"), F.col("start") + SPAN - 1)).alias("start"),
                         F.lit(WINDOW).alias("length")))
    short_hits = (worded.select(*ROW_KEY, F.posexplode("_w").alias("start", "word"))
                  .select(*ROW_KEY, "start", F.xxhash64("word").alias("seed")).join(short_seeds, "seed")
                  .select(*ROW_KEY, (F.col("start") - F.col("at")).alias("start"), "length")
                  .filter("start >= 0"))
    near = (long_hits.unionByName(short_hits).groupBy(*ROW_KEY)
            .agg(F.collect_set(F.struct("start", "length")).alias("_near")))
    near = stored(near, "seed-hits")
    # Only texts in a bucket with a hit are sent to the join; the number of buckets bounds the broadcast.
    bucket = F.col("_k1").bitwiseAND(F.lit(HIT_BUCKETS - 1)).alias("_bucket")
    texts = (keyed.select("*", bucket).join(F.broadcast(near.select(bucket).distinct()), "_bucket", "left_semi")
             .join(near, ROW_KEY).dropDuplicates(ROW_KEY)
             .select(*ROW_KEY, "_near", plain_words(F.col(text_col)).alias("_w"))
             .select(*ROW_KEY, F.explode(let(F.col("_w"), lambda w: F.transform(
                 "_near", lambda s: F.struct(
                     s["start"].alias("start"), s["length"].alias("length"),
                     F.array_join(F.slice(w, s["start"] + 1, s["length"]), " ").alias("_window"))))).alias("s"))
             .select(*ROW_KEY, "s.*"))
    found = (texts.join(windows, "_window").groupBy(*ROW_KEY)
             .agg(F.collect_set(F.struct("start", "length")).alias("_spans"), F.collect_set("_item").alias("_items"))
             .select(*ROW_KEY, _covered(F.col("_spans")).alias("n_hit"),
                     F.sort_array(F.transform("_items", lambda x: x.cast("string"))).alias("items")))
    counted = keyed.select(id_col, *ROW_KEY, F.size(plain_words(F.col(text_col))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(stored(found, "benchmark-hits"), ROW_KEY, "left").select(
        *ROW_KEY, id_col, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _covered(spans: Column) -> Column:
    """Number of words inside the union of (start, length) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(acc: Column, s: Column) -> Column:
        end = F.greatest(acc["end"], s["start"] + s["length"])
        return F.struct((acc["n"] + end - F.greatest(acc["end"], s["start"])).cast("long").alias("n"),
                        end.alias("end"))

    return F.aggregate(F.sort_array(spans), start, add, lambda acc: acc["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = find_contamination(docs, items, id_col, text_col).filter("contaminated").select(*ROW_KEY)
    return with_row_key(docs, id_col, text_col).join(
        stored(found, "contaminated"), ROW_KEY, "left_anti").drop(*ROW_KEY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ``benchmark``, with the items they come from."""
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
