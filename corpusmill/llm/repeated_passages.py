"""Removes passages that occurred before, by hashing sentences.

Texts are cut into sentences, at line ends and after closing punctuation.  Each is normalised
(lower case, single spaces) and hashed; digests are grouped over the whole corpus, and the
occurrence with the lowest document id, then position, is kept.  Later occurrences that
follow each other, apart from very short sentences, form a passage, and passages of at least
``MIN_PASSAGE`` words are removed.  Every removal keeps its character offsets in the original
text and the document that holds the kept occurrence.

Null and empty texts hold nothing to remove.  Rows with equal id and text are one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents, stored
from corpusmill.session import spread

MIN_SENTENCE = 4
MIN_PASSAGE = 25
#: Characters of short sentences that may lie between two parts of a passage.
MAX_GAP = 40
SENTENCE = re.compile(r"[^\s][^\n]*?(?:[.!?](?=\s)|(?=\n)|\Z)")


def _sentences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        row, start, end, words, digest = [], [], [], [], []
        for i, text in enumerate(b["text"]):
            for m in SENTENCE.finditer(text or ""):
                tokens = m[0].lower().split()
                if len(tokens) >= MIN_SENTENCE:
                    row.append(i)
                    start.append(m.start())
                    end.append(m.end())
                    words.append(len(tokens))
                    digest.append(xxhash.xxh3_128_digest(" ".join(tokens)))
        halves = np.frombuffer(b"".join(digest), np.int64).reshape(-1, 2)
        yield b[["id", "k"]].iloc[row].assign(start=start, end=end, words=words, d1=halves[:, 0], d2=halves[:, 1])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage to remove: row key ``k``, id, start, end, n_words, first_id (where it is kept)."""
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.filter(F.length(text_col) > 0).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col, id_col).alias("k"), F.col(text_col).alias("text"))
    units = stored(spread(texts).mapInPandas(
        _sentences, f"id {id_type}, k long, start int, end int, words int, d1 long, d2 long"), "sentences")
    first = stored(units.groupBy("d1", "d2").agg(
        F.min(F.struct("id", "k", "start")).alias("first"), F.max(F.struct("id", "k", "start")).alias("last"))
        .filter("first != last").drop("last"), "repeated-sentences")
    again = stored(units.join(first, ["d1", "d2"]).filter(F.struct("id", "k", "start") != F.col("first")).select(
        "id", "k", "start", "end", "words", F.col("first.id").alias("first_id")), "later-sentences").distinct()
    in_text = W.partitionBy("id", "k").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_text) > MAX_GAP, F.lit(True))
    return (again.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(in_text))
            .groupBy("id", "k", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                F.min_by("first_id", "start").alias("first_id"))
            .filter(F.col("n_words") >= MIN_PASSAGE).drop("passage"))


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that an earlier document or an earlier place holds."""
    cuts = repeated_passages(docs, id_col, text_col).groupBy("k").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    pieces = F.transform(F.concat("_cuts", F.array(F.struct(
        F.length(text_col).alias("start"), F.length(text_col).alias("end")))), lambda c, i: F.substring(
        F.col(text_col), F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0)) + 1,
        c["start"] - F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0))))
    keyed = docs.withColumn("_k", F.xxhash64(text_col, id_col))
    return keyed.join(stored(cuts.withColumnRenamed("k", "_k"), "passage-cuts"), "_k", "left").withColumn(
        text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(F.array_join(pieces, ""))).drop("_k", "_cuts")


def later_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``documents`` that repeats an earlier one, with its offsets and the document that keeps it."""
    return repeated_passages(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "start", "end", "n_words", F.col("first_id").alias("kept_doc_id"))
