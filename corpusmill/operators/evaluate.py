"""Evaluation operators: per-row label recall, entity overlap, string similarity, P/R/F, AUC, release gate.

Per-row measures are array expressions; corpus-level measures are one
aggregation each.  Only string similarity needs Python (``difflib``), run as an
Arrow-batched pandas UDF over the mismatched rows alone.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.text import json_object
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from corpusmill.functions.labels import rounded_above_floor

HEADLINE_METRICS = ["cats_micro_f", "ents_f"]


def labels_above_floor(cats: Column) -> Column:
    """Sorted keys whose score, rounded to two decimals, exceeds n/100 rounded likewise (n = keys)."""
    n = F.size(cats)
    return F.array_sort(F.map_keys(F.map_filter(cats, lambda k, v: rounded_above_floor(v, n))))


def label_recall(truth: Column, predicted: Column) -> Column:
    """Distinct true labels found among the predictions, over distinct true labels."""
    t = F.array_distinct(truth)
    return F.try_divide(F.size(F.array_intersect(t, predicted)).cast("double"), F.size(t).cast("double"))


def clean_phrases(c: Column, sentinel: str = "None") -> Column:
    """A ground-truth list with null read as empty and the sentinel removed."""
    return F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != F.lit(sentinel)))


def overlap_percentage(gt: Column, found: Column) -> Column:
    """100 x distinct shared phrases / gt phrases (repeats counted), rounded half to even.

    0 when nothing was found; otherwise null when the ground truth is empty.
    """
    shared = F.size(F.array_intersect(F.array_distinct(gt), F.array_distinct(found)))
    pct = F.try_divide(F.lit(100.0) * shared, F.size(gt).cast("double"))
    return F.when(F.size(found) == 0, F.lit(0.0)).otherwise(F.bround(pct, 0))


def similarity_ratio(a: str, b: str) -> float:
    """``2 M / (len(a) + len(b))`` x 100 over recursive longest common blocks, no junk."""
    if not a and not b:
        return 100.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio() * 100.0


@pandas_udf(DoubleType())
def similarity_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity_ratio(x or "", y or "") for x, y in zip(a, b)])


def prf(tp: Column, fp: Column, fn: Column) -> list[Column]:
    p = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    r = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    f = F.try_divide(F.lit(2.0) * p * r, p + r)
    return [p.alias("precision"), r.alias("recall"), f.alias("f")]


def count_by_score(rows: DataFrame, labels_col: str, scores_col: str) -> DataFrame:
    """Rows with (``pos``) and without (``neg``) each label per score that they give it.

    Only labels that a row holds or scores are expanded.  All other rows score 0 without
    holding the label; they are added as one count per label.
    """
    labels = F.array_compact(F.coalesce(F.col(labels_col), F.array().cast("array<string>")))
    pairs = rows.select(labels.alias("held"), F.col(scores_col).alias("scores")).select(
        F.explode(F.array_union("held", F.coalesce(F.map_keys("scores"), F.array().cast("array<string>")))).alias("label"),
        "held", "scores").select(
        "label", F.array_contains("held", F.col("label")).alias("positive"),
        F.coalesce(F.try_element_at("scores", F.col("label")), F.lit(0.0)).cast("double").alias("score"))
    seen = pairs.groupBy("label", "score").agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    everything = rows.agg(F.count(F.lit(1)).alias("rows")).scalar()
    others = seen.groupBy("label").agg(F.sum(F.col("pos") + F.col("neg")).alias("seen")).select(
        "label", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("pos"), (everything - F.col("seen")).alias("neg"))
    return seen.unionByName(others).groupBy("label", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def per_label_counts(by_score: DataFrame, threshold: float) -> DataFrame:
    """tp, fp and fn per label from :func:`count_by_score`, where scores from ``threshold`` on predict the label."""
    predicted = F.col("score") >= threshold
    return by_score.groupBy("label").agg(
        F.sum(F.when(predicted, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(predicted, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(predicted, 0).otherwise(F.col("pos"))).alias("fn"))


def with_running_totals(by_score: DataFrame, counts: list[str], buckets_per_unit: int = 32) -> DataFrame:
    """Add ``<count>_below`` to :func:`count_by_score`: the label's total of each count at lower scores.

    That is the running total of the score bucket's predecessors (a small per-label table of bucket
    totals) plus what lies below inside the bucket, so no label's scores are ever ranked in a single
    task.  Buckets have equal width in log-odds, because most scores of a classifier lie close to 0 or 1.
    """
    score = F.col("score")
    bucket = (F.when(score <= 0, -1_000_000).when(score >= 1, 1_000_000)
              .otherwise(F.floor(F.log(score / (1 - score)) * buckets_per_unit)).cast("int"))
    by_score = by_score.withColumn("_bucket", bucket)
    before = Window.partitionBy("label").orderBy("_bucket")
    offsets = by_score.groupBy("label", "_bucket").agg(*(F.sum(c).alias(f"_{c}") for c in counts)).select(
        "label", "_bucket", *((F.sum(f"_{c}").over(before) - F.col(f"_{c}")).alias(f"_{c}_before") for c in counts))
    inside = Window.partitionBy("label", "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumns({f"_{c}_inside": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in counts})
    return ranked.join(offsets, ["label", "_bucket"]).select(
        *(c for c in by_score.columns if c != "_bucket"),
        *((F.col(f"_{c}_before") + F.col(f"_{c}_inside")).alias(f"{c}_below") for c in counts))


def auc_per_label(by_score: DataFrame) -> DataFrame:
    """Mann-Whitney AUC per label from :func:`count_by_score`; ties count half."""
    ranked = with_running_totals(by_score, ["neg"])
    return ranked.groupBy("label").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select("label", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"))


def best_thresholds(by_score: DataFrame, default: float = 0.5) -> DataFrame:
    """The occurring score with the best F per label from :func:`count_by_score`, ties to the higher score.

    Scores from the threshold on predict the label.  Labels that no row holds are left out.
    """
    seen = by_score.filter(F.col("pos") + F.col("neg") > 0)
    totals = seen.groupBy("label").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")).filter("_p > 0")
    sweep = with_running_totals(seen, ["pos", "neg"]).join(totals, "label").withColumns({
        "tp": F.col("_p") - F.col("pos_below"), "fp": F.col("_n") - F.col("neg_below"), "fn": F.col("pos_below")})
    f = lambda tp, fp, fn: 2 * tp / (2 * tp + fp + fn)
    best = sweep.groupBy("label").agg(F.max(F.struct(
        f(F.col("tp"), F.col("fp"), F.col("fn")).alias("f"), "score", "tp", "fp", "fn")).alias("b"))
    usual = per_label_counts(seen, default).select("label", f(F.col("tp"), F.col("fp"), F.col("fn")).alias("default_f"))
    return best.join(usual, "label").select("label", F.col("b.score").alias("threshold"), F.col("b.f").alias("best_f"),
                                            "b.tp", "b.fp", "b.fn", "default_f")


def release_decision(cats_f: Column, ents_f: Column, readable: Column, threshold: float = 0.8) -> Column:
    """True when readable, at least one metric is present and every present one exceeds the threshold."""
    present = cats_f.isNotNull() | ents_f.isNotNull()
    ok = F.coalesce(cats_f > threshold, F.lit(True)) & F.coalesce(ents_f > threshold, F.lit(True))
    return F.coalesce(readable & present & ok, F.lit(False))


_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def number_at(v: Column, path: str) -> Column:
    """The number at ``path`` of a parsed JSON document, null when absent, null or not a number."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(sub).rlike(_NUMERIC), F.try_variant_get(v, path, "double"))


def parse_metrics(df: DataFrame, col: str = "metrics") -> DataFrame:
    """Add ``_doc`` (parsed JSON), ``readable`` and the two headline metrics."""
    v = json_object(F.col(col))
    readable = v.isNotNull()
    return df.withColumn("_doc", F.when(readable, v)).withColumn("readable", F.coalesce(readable, F.lit(False))) \
        .withColumn("cats_micro_f", number_at(F.col("_doc"), "$.performance.cats_micro_f")) \
        .withColumn("ents_f", number_at(F.col("_doc"), "$.performance.ents_f"))
