"""Removes recurring boilerplate lines with a tree of line templates.

A line is parsed at fixed depth: its number of tokens, then its leading tokens, with tokens
that hold a digit read as variable.  Lines that reach the same leaf in several documents are
compared with the leaf's template, which keeps the most frequent token at each position; a
line that agrees in most positions belongs to it, and the positions that differ are its
variable fields.  Other lines of the leaf stand for themselves.

Templates found in at least ``MIN_DOCS`` documents are dropped wherever they occur.  A
document of which they make up more than half of the words is a copy rather than a page with
boilerplate, and keeps its lines, so that deduplication of whole documents can treat it.

Null and empty texts have no lines and stay as they are.  Equal rows count as one document
and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import BLANKS, ROW_KEY, blank_words, documents, let, stored, with_row_key
from corpusmill.session import spread

MIN_DOCS = 20
DEPTH = 3
AGREEMENT = 0.7
MAX_SHARE = 0.5


def _masked(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(F.regexp_like(w, F.lit("[0-9]")), "<*>").otherwise(w))


def _leaf(line: Column) -> Column:
    """Hash of the path through the tree: token count and leading tokens; null for a blank line."""
    n = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    head = F.slice(F.array_remove(F.split(line, BLANKS, DEPTH + 2), ""), 1, DEPTH)
    return F.when(n > 0, F.xxhash64(n, _masked(head)))


def drop_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with recurring lines removed from ``text_col``, and ``_dropped``, their number."""
    keyed = with_row_key(spread(docs), id_col, text_col)
    rows = keyed.filter(F.col(text_col).isNotNull()).select(
        *ROW_KEY, F.posexplode(F.split(text_col, "\n")).alias("at", "line")).withColumn("leaf", _leaf(F.col("line")))
    lines = stored(rows.select(*ROW_KEY, "leaf").filter("leaf is not null").distinct(), "line-leaves")
    leaves = stored(lines.groupBy("leaf").count()
                    .filter(F.col("count") >= min_docs).select("leaf"), "frequent-leaves")
    busy = stored(rows.join(leaves, "leaf").select(
        *ROW_KEY, "at", "leaf", _masked(blank_words(F.col("line"))).alias("tokens")), "frequent-lines")

    places = busy.select("leaf", F.posexplode("tokens").alias("place", "token")).groupBy("leaf", "place", "token").count()
    template = (places.groupBy("leaf", "place").agg(F.max_by("token", F.struct("count", "token")).alias("token"))
                .groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("t"))
                .select("leaf", F.col("t.token").alias("template")))
    agreeing = F.size(F.filter(F.zip_with("tokens", "template", lambda a, b: a == b), lambda same: same))
    member = agreeing >= AGREEMENT * F.size("tokens")
    matched = stored(busy.join(stored(template, "line-templates"), "leaf").select(
        *ROW_KEY, "at", F.size("tokens").alias("n"), "leaf",
        F.when(member, F.lit(0)).otherwise(F.xxhash64("tokens")).alias("group")), "matched-lines")
    recurring = (matched.select(*ROW_KEY, "leaf", "group").distinct().groupBy("leaf", "group").count()
                 .filter(F.col("count") >= min_docs).drop("count"))
    # Equal rows share a key, so a line of theirs may be listed several times.
    dropped = (matched.join(stored(recurring, "recurring-templates"), ["leaf", "group"]).groupBy(*ROW_KEY)
               .agg(F.collect_set(F.struct("at", "n")).alias("_lines"))
               .select(*ROW_KEY, F.col("_lines.at").alias("_at"), F.aggregate(
                   "_lines", F.lit(0), lambda a, x: a + x["n"]).alias("_n")))

    text = F.col(text_col)
    boilerplate = F.col("_at").isNotNull() & (
        F.col("_n") <= MAX_SHARE * F.size(blank_words(text)))
    rest = F.array_join(let(F.col("_at"), lambda at: F.filter(
        F.split(text, "\n"), lambda line, i: ~F.array_contains(at, i))), "\n")
    return keyed.join(stored(dropped, "dropped-lines"), ROW_KEY, "left").withColumn("_cut", boilerplate).withColumns({
        text_col: F.when(F.col("_cut"), rest).otherwise(text),
        "_dropped": F.when(F.col("_cut"), F.size("_at")).otherwise(0).cast("long")}).drop(*ROW_KEY, "_at", "_n", "_cut")


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text freed of recurring lines, and how many were dropped."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return drop_templates(docs).withColumnRenamed("_dropped", "n_dropped_lines")
