"""Annotation tables: image boxes, COCO documents and text span annotations.

Nested arrays stay nested: filters run as array higher-order functions inside one
row, and only the COCO conversion needs joins (images, annotations and
categories of the same document).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.sources.tables import BOX

# Box categories kept by default in image annotation exports.
DEFAULT_IMAGE_CATEGORIES = ["bottle", "can", "box", "jar", "pouch", "front_label", "logo", "barcode",
                            "price_tag", "lid", "carton", "nutrition_panel"]


def allowed_list(categories: DataFrame, column: str = "category", max_items: int = 100_000) -> list[str]:
    """Bring a category allow-list to the driver after checking its size."""
    n = categories.count()
    if n > max_items:
        raise ValueError(f"category list of {n} entries exceeds {max_items}")
    return sorted(r[0] for r in categories.select(column).collect())


def filter_image_boxes(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Keep allowed boxes with their confidences (paired by position up to the shorter
    list) and drop images left with none."""
    n = F.least(F.size("label"), F.size("label_confidence"))
    pairs = F.arrays_zip(F.slice("label", 1, n).alias("box"), F.slice("label_confidence", 1, n).alias("conf"))
    allowed_arr = F.array(*[F.lit(c) for c in allowed]) if allowed else F.array().cast("array<string>")
    kept = F.filter(pairs, lambda p: F.array_contains(allowed_arr, p["box"]["label"]))
    out = df.withColumn("_kept", F.when(F.col("label").isNull(), F.array()).otherwise(kept))
    out = out.filter(F.size("_kept") > 0)
    return out.select("image_url",
                      F.transform("_kept", lambda p: p["box"]).alias("label"),
                      F.transform("_kept", lambda p: p["conf"]).alias("label_confidence"),
                      "image_width", "image_height")


def image_url_from_coco(url: Column, prefix: str) -> Column:
    """``prefix`` plus the part of ``url`` after its third ``/``."""
    return F.concat(F.lit(prefix), F.regexp_extract(url, r"^(?:[^/]*/){3}([\s\S]*)$", 1))


def coco_parts(coco: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split COCO documents into image, annotation (with position) and category tables."""
    images = coco.select("export_id", F.explode("images").alias("i")).select(
        "export_id", F.col("i.id").alias("image_id"), F.col("i.width").alias("image_width"),
        F.col("i.height").alias("image_height"), F.col("i.coco_url").alias("coco_url"))
    annotations = coco.select("export_id", F.posexplode("annotations").alias("pos", "a")).select(
        "export_id", "pos", F.col("a.image_id").alias("image_id"), F.col("a.category_id").alias("category_id"),
        F.col("a.bbox").alias("bbox"))
    categories = coco.select("export_id", F.explode("categories").alias("c")).select(
        "export_id", F.col("c.id").alias("category_id"), F.col("c.name").alias("name")) \
        .groupBy("export_id", "category_id").agg(F.min("name").alias("name"))
    return images, annotations, categories


def coco_to_image_rows(coco: DataFrame, image_prefix: str = "images/", allowed: list[str] | None = None) -> DataFrame:
    """One row per COCO image with corner boxes in annotation order and confidence 1.0."""
    images, annotations, categories = coco_parts(coco)
    named = annotations.join(categories, ["export_id", "category_id"], "left")
    if allowed is not None:
        named = named.filter(F.col("name").isin(allowed))
    b = F.col("bbox")
    x, y, w, h = (F.get(b, i) for i in range(4))
    boxes = named.select("export_id", "image_id", "pos", F.struct(
        F.col("name").alias("label"), x.alias("topX"), y.alias("topY"),
        (x + w).alias("bottomX"), (y + h).alias("bottomY")).alias("box"))
    per_image = boxes.groupBy("export_id", "image_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "box"))).alias("_boxes"))
    out = images.join(per_image, ["export_id", "image_id"], "left")
    label = F.coalesce(F.transform("_boxes", lambda p: p["box"]), F.array().cast(f"array<{BOX}>"))
    return out.select("export_id", "image_id", image_url_from_coco(F.col("coco_url"), image_prefix).alias("image_url"),
                      "image_width", "image_height", label.alias("label")) \
        .withColumn("label_confidence", F.array_repeat(F.lit(1.0), F.size("label")))


def select_spans(df: DataFrame, targets: list[str]) -> DataFrame:
    """Keep spans whose label is a target, in order; drop records left with none."""
    targets_arr = F.array(*[F.lit(t) for t in targets])
    out = df.withColumn("spans", F.filter("spans", lambda s: F.array_contains(targets_arr, s["label"])))
    return out.filter(F.size("spans") > 0)
