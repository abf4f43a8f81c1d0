"""Label preparation jobs over the labelled text export and the claim flags.

Labels are read from list literals such as ``['dairy', "SNACK"]``: upper-cased,
``NONE`` removed, unparsable values giving an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.labels import parse_label_list
from corpusmill.operators import labels as L
from corpusmill.operators.profile import onehot_positives
from corpusmill.operators.sampling import seeded_fraction
from corpusmill.session import work_dir
from corpusmill.sources.files import write_parquet
from corpusmill.sources.tables import CLAIM_COLUMNS, read_table


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``labelled_texts`` with the parsed ``labels`` list."""
    return read_table(spark, data_dir, "labelled_texts").withColumn("labels", parse_label_list("label"))


def has_text(col: str = "text"):
    return F.col(col).isNotNull() & (F.col(col) != F.lit("None"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label (a label listed twice in a row counts once); empty lists count under null."""
    rows = labelled_rows(spark, data_dir)
    labels = F.when(F.size("labels") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.array_distinct("labels"))
    return (rows.select(F.explode(labels).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("label").asc_nulls_last()))


def claim_label_lists(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Claim flags to label lists, with a negative flag and rare flags dropped."""
    df = read_table(spark, data_dir, "product_texts").select("record_id", *CLAIM_COLUMNS)
    df = L.add_negative_flag(df, CLAIM_COLUMNS)
    flags = CLAIM_COLUMNS + ["negative"]
    keep = L.frequent_flag_columns(df, flags, min_count)
    return df.select("record_id", L.flags_to_labels(keep).alias("labels"))


def onehot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives of each claim column, largest first."""
    df = read_table(spark, data_dir, "product_texts")
    return onehot_positives(df, CLAIM_COLUMNS).orderBy(F.col("positives").desc(), F.col("column"))


def multiclass_table(spark: SparkSession, data_dir: str, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Single-label texts and the texts dropped for conflicting labels."""
    rows = labelled_rows(spark, data_dir).filter(has_text())
    pairs = rows.select("pvid", "text", F.explode(F.array_distinct("labels")).alias("label"))
    frequent = L.frequent_labels(pairs, "label", min_count)
    kept_pairs = pairs.join(frequent, "label", "left_semi")
    per_text = kept_pairs.groupBy("text").agg(F.sort_array(F.collect_set("label")).alias("labels"))
    pvids = rows.groupBy("text").agg(F.min("pvid").alias("pvid"))
    merged = per_text.join(pvids, "text")
    single = merged.filter(F.size("labels") == 1).select("text", F.col("labels")[0].alias("label"), "pvid")
    conflicting = merged.filter(F.size("labels") > 1)
    return single, conflicting


def multiclass_label_table(spark: SparkSession, data_dir: str, min_count: int = 100,
                           out_dir: str | None = None) -> DataFrame:
    """One row per text with exactly one frequent label; reports how many texts conflicted."""
    out_dir = out_dir or work_dir(spark, "multiclass_label_table")
    single, conflicting = multiclass_table(spark, data_dir, min_count)
    report = conflicting.agg(F.count(F.lit(1)).alias("conflicting_texts"))
    report.write.mode("overwrite").json(f"{out_dir}/report")
    return write_parquet(single, f"{out_dir}/table").select("text", "label", "pvid")


def replace_labels(spark: SparkSession, data_dir: str, to_replace: list[str] | None = None,
                   value: str = "SNACK_BAKERY") -> DataFrame:
    """Merge several labels into one across the labelled table."""
    to_replace = [x.upper() for x in (to_replace or ["BAKERY", "SNACK"])]
    rows = labelled_rows(spark, data_dir)
    return rows.select("pvid", "text", L.replace_labels(F.col("labels"), to_replace, value.upper()).alias("labels"))


def downsample_labels(spark: SparkSession, data_dir: str, min_count: int = 100, seed: int = 42) -> DataFrame:
    """Every label class of the single-label table sampled down to the smallest class."""
    single, _ = multiclass_table(spark, data_dir, min_count)
    return L.downsample(single, "label", seed).select("text", "label", "pvid")


def cap_per_label(spark: SparkSession, data_dir: str, count: int = 100, seed: int = 42,
                  out_dir: str | None = None) -> DataFrame:
    """Each label class capped at ``count`` pairs; unsampled texts listed as excluded."""
    out_dir = out_dir or work_dir(spark, "cap_per_label")
    rows = labelled_rows(spark, data_dir).filter(has_text() & (F.size("labels") > 0))
    pairs = rows.select("pvid", "text", F.explode(F.array_distinct("labels")).alias("label"))
    result = write_parquet(L.cap_per_label(pairs, count, "label", "text", seed), f"{out_dir}/parts",
                           partition_by=["part"])
    return result.select("pvid", "text", "label", "part")


def lowercase_augment(spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = 42) -> DataFrame:
    """Lower-case a seeded ~``share`` of training texts; the draw depends only on the row."""
    rows = read_table(spark, data_dir, "labelled_texts").filter(F.col("text").isNotNull())
    chosen = seeded_fraction(seed, "pvid", "text", "label") < F.lit(share)
    return rows.select("pvid", "text", F.when(chosen, F.lower("text")).otherwise(F.col("text")).alias("text_out"),
                       chosen.alias("augmented"))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that share each pair of labels, and the texts of either label.

    A text has every label that any of its rows lists.  Pairs are formed once per distinct
    set of labels and weighted by its texts, of which most sets have many.
    """
    rows = labelled_rows(spark, data_dir).filter(has_text() & (F.size("labels") > 0))
    sets = (rows.select("text", F.explode("labels").alias("label")).groupBy("text").agg(F.collect_set("label").alias("labels"))
            .groupBy(F.array_sort("labels").alias("labels")).agg(F.count(F.lit(1)).alias("texts")))
    sets = write_parquet(sets, work_dir(spark, "label_cooccurrence"))
    singles = sets.select("texts", F.explode("labels").alias("label")).groupBy("label").agg(F.sum("texts").alias("n"))
    pairs = (sets.select("texts", "labels", F.explode("labels").alias("label_a"))
             .select("texts", "label_a", F.explode(F.filter("labels", lambda b: b > F.col("label_a"))).alias("label_b"))
             .groupBy("label_a", "label_b").agg(F.sum("texts").alias("texts")))
    of = lambda side: singles.select(F.col("label").alias(f"label_{side}"), F.col("n").alias(f"texts_{side}"))
    return pairs.join(of("a"), "label_a").join(of("b"), "label_b").select("label_a", "label_b", "texts", "texts_a", "texts_b")
