"""Quality rules whose thresholds follow each language and source.

One pass measures every text.  Quantile sketches of the measures are built per language
and source, and merged upwards to languages and to the whole corpus; a group with fewer
than ``MIN_GROUP`` texts uses the sketch above it.  A text is rejected when a measure lies
far outside the spread of its group, or when it fails the fixed minimum rules.

Nulls in the text count as texts without words, which fail.  A null language or source is
a group of its own.  Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import BLANKS, blank_words, documents, let, stored
from corpusmill.session import spread

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GROUP = 200
#: Measure: the smallest distance above the group's upper quartile that counts as an outlier.
MEASURES = {"symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.15, "word_length": 4.0}
FENCE = 6.0


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text."""
    def oct_hashes(h: Column) -> Column:
        for step in (1, 2, 4):
            h = let(h, lambda v: F.transform(v, lambda x, i: F.xxhash64(x, F.get(v, i + step))))
        return let(h, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (REPEAT_WINDOW - 1), F.lit(0))))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        repeated = let(placed, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda s, i: (s["h"] == F.get(p, i - 1)["h"]) | (s["h"] == F.get(p, i + 1)["h"])),
            lambda s: s["at"])))
        return let(repeated, lambda r: F.aggregate(
            F.transform(r, lambda at, i: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(r, i + 1) - at, F.lit(REPEAT_WINDOW)))),
            F.lit(0).cast("long"), lambda a, x: a + x))

    return let(oct_hashes(F.transform(words, lambda w: F.xxhash64(w))), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    words = blank_words(text)
    both = let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    counts = {
        "_m": both,
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(BLANKS[:-1]))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_lines": F.size(lines),
    }
    return docs.withColumns(counts).withColumns(
        {"n_words": F.col("_m.n").cast("long"), "n_repeat_words": F.col("_m.r")}).drop("_m")


def _shares(measured: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return measured.withColumns({
        "symbol_share": F.col("n_symbols") / n, "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / n})


def _judged(measured: DataFrame, fences: DataFrame) -> DataFrame:
    """Adds base_failed and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = reduce(and_, (F.col(name) <= F.col(f"{name}_most") for name in MEASURES))
    return measured.join(fences.withColumnsRenamed({"_lang": "_l", "_source": "_s"}), same_group("_l", "_s")).withColumns(
        {"base_failed": failed, "kept": ~failed & usual})


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, the counts of ``measure``, base_failed, kept, and the shares with their thresholds."""
    grouped = _grouped(docs.select(id_col, F.col(text_col).alias("_text"), lang_col, source_col), lang_col, source_col)
    table = stored(_shares(measure(spread(grouped), "_text")).drop("_text"), "text-measures")
    return _judged(table, stored(_fences(table), "quality-thresholds")).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES, *[f"{name}_most" for name in MEASURES])


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    Texts are measured a second time, which is cheaper than moving them all to join their verdicts.
    """
    slim = _grouped(docs.select(F.col(text_col).alias("_text"), lang_col, source_col), lang_col, source_col)
    table = stored(_shares(measure(spread(slim), "_text")).drop("_text"), "text-measures")
    fences = stored(_fences(table), "quality-thresholds")
    rows = _grouped(spread(docs).select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"), lang_col, source_col),
                    lang_col, source_col)
    return _judged(_shares(measure(rows, "_text")), fences).filter("kept").select("_row.*")


def _grouped(docs: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    return docs.withColumnsRenamed({lang_col: "_lang", source_col: "_source"})


def same_group(lang: str, source: str) -> Column:
    return F.col("_lang").eqNullSafe(F.col(lang)) & F.col("_source").eqNullSafe(F.col(source))


def _fences(table: DataFrame) -> DataFrame:
    """The largest usual value of each measure, per language and source."""
    groups = table.filter(F.col("n_words") >= MIN_WORDS).groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in MEASURES])
    groups = stored(groups, "quality-sketches")

    def merged(keys: list[str], suffix: str) -> DataFrame:
        return groups.groupBy(*[F.col(k).alias(f"{k}{suffix}") for k in keys]).agg(
            F.sum("n").alias(f"n{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}{suffix}") for m in MEASURES])

    everything = table.select("_lang", "_source").distinct()
    own = groups.withColumnsRenamed({"_lang": "_l", "_source": "_s"})
    by_lang, overall = merged(["_lang"], "_g"), merged([], "_all")
    joined = (everything.join(own, same_group("_l", "_s"), "left")
              .join(by_lang, F.col("_lang").eqNullSafe(F.col("_lang_g")), "left")
              .join(F.broadcast(overall), F.lit(True), "left"))

    def most(m: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(m)).when(
            F.col("n_g") >= MIN_GROUP, F.col(f"{m}_g")).otherwise(F.col(f"{m}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        fence = high + F.greatest(FENCE * (high - low), F.lit(MEASURES[m]))
        return F.coalesce(fence, F.lit(float("inf"))).alias(f"{m}_most")

    return joined.select("_lang", "_source", *[most(m) for m in MEASURES])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(documents(spark, data_dir))
