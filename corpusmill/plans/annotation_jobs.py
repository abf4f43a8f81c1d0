"""Annotation jobs: image box exports, COCO conversion, text annotation review and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import annotations as A
from corpusmill.session import work_dir
from corpusmill.sources.files import read_category_list, read_jsonl, write_jsonl
from corpusmill.sources.tables import SCHEMAS, read_table


def image_annotation_export(spark: SparkSession, data_dir: str, categories_path: str | None = None,
                            shards: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Keep allowed boxes of every image annotation shard and write them as JSON lines.

    ``shards`` is a path pattern of annotation shards (default: the annotation
    table); ``categories_path`` is a file with one allowed category per line
    (default: the standard twelve, written to the run folder).  Output goes to a
    folder apart from the inputs so a rerun never reads its own output.
    """
    out_dir = out_dir or work_dir(spark, "image_annotation_export")
    if categories_path is None:
        categories_path = f"{out_dir}/categories"
        spark.createDataFrame([(c,) for c in A.DEFAULT_IMAGE_CATEGORIES], "value string") \
            .coalesce(1).write.mode("overwrite").text(categories_path)
    allowed = A.allowed_list(read_category_list(spark, categories_path))
    if shards is None:
        source = read_table(spark, data_dir, "image_annotations")
    else:
        source = read_jsonl(spark, shards, SCHEMAS["image_annotations"])
    kept = A.filter_image_boxes(source, allowed)
    write_jsonl(kept, f"{out_dir}/export")
    return read_jsonl(spark, f"{out_dir}/export", SCHEMAS["image_annotations"])


def coco_conversion(spark: SparkSession, data_dir: str, allowed: list[str] | None = None,
                    image_prefix: str = "images/", out_dir: str | None = None) -> DataFrame:
    """Convert COCO documents into per-image rows with corner boxes; write JSON lines."""
    out_dir = out_dir or work_dir(spark, "coco_conversion")
    rows = A.coco_to_image_rows(read_table(spark, data_dir, "coco_exports"), image_prefix, allowed)
    write_jsonl(rows, f"{out_dir}/images")
    schema = ("export_id bigint, image_id bigint, image_url string, image_width int, image_height int, "
              f"label array<{A.BOX}>, label_confidence array<double>")
    return read_jsonl(spark, f"{out_dir}/images", schema)


def image_label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxes per label and, under a null label, the total, largest first."""
    boxes = read_table(spark, data_dir, "image_annotations").select(F.explode("label").alias("b"))
    counts = boxes.groupBy(F.col("b.label").alias("label")).agg(F.count(F.lit(1)).alias("boxes"))
    total = boxes.agg(F.count(F.lit(1)).alias("boxes")).select(F.lit(None).cast("string").alias("label"), "boxes")
    return counts.filter(F.col("label").isNotNull()).unionByName(total).orderBy(F.col("boxes").desc(), "label")


def coco_label_frequency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotations per category name; unknown category ids count under null and are reported."""
    out_dir = out_dir or work_dir(spark, "coco_label_frequency")
    _, annotations, categories = A.coco_parts(read_table(spark, data_dir, "coco_exports"))
    named = annotations.join(categories, ["export_id", "category_id"], "left")
    named.filter(F.col("name").isNull()).select("export_id", "category_id").distinct() \
        .write.mode("overwrite").json(f"{out_dir}/unknown_categories")
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("annotations")) \
        .orderBy(F.col("annotations").desc(), F.col("name").asc_nulls_last())


TEXT_ANNOTATION_COLUMNS = ["dataset", "_session_id", "text", "label", "accept", "spans", "answer", "annotated_at"]


def text_annotation_review(spark: SparkSession, data_dir: str, targets: list[str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Keep spans with target labels, drop records left with none, write JSON lines."""
    out_dir = out_dir or work_dir(spark, "text_annotation_review")
    kept = A.select_spans(read_table(spark, data_dir, "text_annotations"), targets or ["INGREDIENT"])
    write_jsonl(kept.select(*TEXT_ANNOTATION_COLUMNS), f"{out_dir}/review")
    return read_jsonl(spark, f"{out_dir}/review", SCHEMAS["text_annotations"]).select(*TEXT_ANNOTATION_COLUMNS)


def annotator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null texts per annotator session and per binary label."""
    df = read_table(spark, data_dir, "text_annotations").select("_session_id", "label", "text")
    keyed = df.select(F.explode(F.array(
        F.struct(F.lit("session").alias("kind"), F.col("_session_id").alias("value")),
        F.struct(F.lit("label").alias("kind"), F.col("label").alias("value")))).alias("k"), "text")
    return (keyed.filter(F.col("k.value").isNotNull())
            .groupBy("k.kind", "k.value").agg(F.count("text").alias("texts"))
            .select("kind", "value", "texts"))


def accepted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the first accepted label of each record."""
    first = F.get(F.col("accept"), 0)
    df = read_table(spark, data_dir, "text_annotations").select(first.alias("label")).filter(F.col("label").isNotNull())
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("records")).orderBy(F.col("records").desc(), "label")


def span_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans per span label (exact)."""
    df = read_table(spark, data_dir, "text_annotations").select(F.explode("spans").alias("s"))
    return df.groupBy(F.col("s.label").alias("label")).agg(F.count(F.lit(1)).alias("spans")) \
        .orderBy(F.col("spans").desc(), F.col("label"))


def merge_annotations(spark: SparkSession, data_dir: str, sources: list[str] | None = None,
                      target: str = "merged", out_dir: str | None = None) -> DataFrame:
    """Merge annotation datasets into ``target``, keeping each row's old dataset name."""
    out_dir = out_dir or work_dir(spark, "merge_annotations")
    df = read_table(spark, data_dir, "text_annotations")
    if sources is not None:
        df = df.filter(F.col("dataset").isin(sources))
    merged = df.select(F.lit(target).alias("dataset"), F.col("dataset").alias("source_dataset"),
                       *TEXT_ANNOTATION_COLUMNS[1:])
    merged.write.mode("overwrite").parquet(f"{out_dir}/{target}")
    return spark.read.parquet(f"{out_dir}/{target}")

