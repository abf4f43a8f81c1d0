"""Mixes sources to target weights by hash thresholds.

Each document has a fixed hash.  Words are summed by source and hash bucket; the bucket in
which a source's budget runs out is the boundary bucket, and only its documents are summed
again in finer buckets.  Documents below the final threshold are taken, without any sorting.
The thresholds of smaller budgets lie below those of larger ones, so the mixes are nested.
A target above a source's size takes whole copies of the source first.

Sources weigh 1, 2, 3, repeating in order of their names with null last.  Null texts have size 0
and are taken with the copies.  Equal rows are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corpusmill.llm.columns import count_blank_words, documents, stored
from corpusmill.session import spread

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BITS = 10
LEVELS = 5


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its words, ``source_size``, and its ``target`` share of all words.

    Targets follow the weights but stop at three times the source's size.  A source stops when
    its limit per unit of weight lies below the common level, so the level follows from running
    sums over the sources in order of that ratio.  There is one row per source here.
    """
    per_source = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (order % len(WEIGHTS) + 1).cast("int"))
    limit = MAX_COPIES * F.col("source_size").cast("double")
    ranked = per_source.withColumn("weight", weight).withColumn("ratio", limit / F.col("weight"))
    before = W.orderBy("ratio", F.col("source").asc_nulls_first()).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The first source whose ratio exceeds the level left for it and those after it fixes the level.
    levelled = ranked.withColumn("level", level).withColumn("level", F.min(
        F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(everything)["level"])
    return levelled.select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def _bucket(level: int) -> Column:
    """The hash's bits of one level, as 0 to 1023."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1))


def _hash(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), id_col, text_col)


def document_sizes(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """(id, source, size, hash) of every row."""
    return stored(spread(docs.select(id_col, source_col, text_col)).select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_blank_words(F.col(text_col)).alias("size"),
        _hash(seed, id_col, text_col).alias("hash")), "document-sizes")


def plan_mix(sizes: DataFrame) -> DataFrame:
    """Per source (as ``_source``) its size and target, whole copies, and the hash ``end`` of those taken once more."""
    budgets = stored(source_targets(sizes), "source-targets").withColumnRenamed("source", "_source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = budgets.withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # ``bound`` collects the bucket numbers of the boundary from the first level down.
    edge = budgets.select("_source", "rest", F.lit(0).cast("long").alias("bound"))
    for level in range(LEVELS):
        inside = sizes.join(edge, _same_source()) if level == 0 else sizes.join(edge, _same_source()).filter(
            F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("bound"))
        sums = inside.groupBy("_source", "rest", "bound", _bucket(level).alias("b")).agg(F.sum("size").alias("s"))
        below = F.sum("s").over(W.partitionBy("_source").orderBy("b")) - F.col("s")
        # The last bucket that begins within the budget; all before it are taken.
        edge = stored(sums.withColumn("below", below).filter(F.col("below") <= F.col("rest")).groupBy("_source").agg(
            F.max_by(F.struct((F.col("rest") - F.col("below")).alias("rest"),
                              (F.shiftleft("bound", BITS) + F.col("b")).alias("bound")), "b").alias("e"))
            .select("_source", "e.*"), "mix-boundary")
    threshold = edge.join(sizes, _same_source() & (
        F.shiftrightunsigned("hash", 64 - BITS * LEVELS) == F.col("bound"))).groupBy("_source", "bound", "rest").agg(
        F.sum("size").alias("last")).select(
        # The boundary is down to single documents; they are taken if that comes nearer to the target.
        F.col("_source").alias("_s"), (F.col("bound") + (F.col("last") <= 2 * F.col("rest")).cast("long")).alias("end"))
    return stored(budgets.join(threshold, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "rest"), "mix-plan")


def _copies() -> Column:
    once_more = (F.shiftrightunsigned("hash", 64 - BITS * LEVELS) < F.col("end")) & (F.col("whole") < MAX_COPIES)
    return F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")


def mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """The mixed rows of ``docs``, each as often as it is taken."""
    plan = plan_mix(document_sizes(docs, seed, id_col, text_col, source_col))
    rows = docs.select(F.struct("*").alias("_row"), F.col(source_col).alias("source"),
                       _hash(seed, id_col, text_col).alias("hash"))
    return rows.join(plan, _same_source()).withColumn("_copies", _copies()).filter("_copies > 0").select(
        "_row", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("_row.*")


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("_source"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    sizes = document_sizes(documents(spark, data_dir))
    return sizes.join(plan_mix(sizes), _same_source()).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
