"""Annotation jobs on rows made up for the tests."""

from __future__ import annotations

import tempfile

from corpusmill.plans import annotation_jobs, training
from corpusmill.sources.files import write_jsonl
from corpusmill.sources.tables import SCHEMAS


def test_image_shards_and_category_file(spark):
    """Shards are read by pattern; only boxes of listed categories with a confidence stay."""
    box = lambda label: (label, 0.1, 0.2, 0.3, 0.4)
    shards = {"a-1": [("u1", [box("can"), box("Can"), box("lid")], [0.9, 0.8], 10, 20), ("u2", [box("jar")], [0.5], 1, 2)],
              "a-2": [("u3", None, [0.5], 1, 2), ("u4", [box("lid"), box("can")], [0.1, 0.2], 3, 4)],
              "b-1": [("u5", [box("can")], [0.5], 1, 2)]}
    folder = tempfile.mkdtemp(prefix="shards-")
    for name, rows in shards.items():
        write_jsonl(spark.createDataFrame(rows, SCHEMAS["image_annotations"]), f"{folder}/{name}")
    spark.createDataFrame([("can",), ("",), ("lid",), ("can",)], "value string").coalesce(1).write.text(f"{folder}/categories")
    found = annotation_jobs.image_annotation_export(spark, folder, shards=f"{folder}/a-*", categories_path=f"{folder}/categories")
    assert sorted((r.image_url, [b.label for b in r.label], r.label_confidence, r.image_width) for r in found.collect()) == [
        ("u1", ["can"], [0.9], 10), ("u4", ["lid", "can"], [0.1, 0.2], 3)]


def test_coco_conversion_of_allowed_categories(spark):
    document = (1, None, [(5, 100, 50, "https://host/x/a b.png"), (6, 10, 10, "https://host/c.png")],
                [(5, 1, [1.0, 2.0, 3.0, 4.0]), (5, 2, [0.0, 0.0, 9.0, 9.0]), (5, 1, [5.0, 5.0, 1.0, 1.0]), (7, 1, [1.0, 1.0, 1.0, 1.0])],
                [(1, "can"), (2, "lid")])
    folder = tempfile.mkdtemp(prefix="coco-")
    spark.createDataFrame([document], SCHEMAS["coco_exports"]).write.parquet(f"{folder}/coco_exports.parquet")
    corners = lambda found: {r.image_id: [tuple(b) for b in r.label] for r in found.collect()}
    every = corners(annotation_jobs.coco_conversion(spark, folder))
    assert every[5] == [("can", 1.0, 2.0, 4.0, 6.0), ("lid", 0.0, 0.0, 9.0, 9.0), ("can", 5.0, 5.0, 6.0, 6.0)]
    assert corners(annotation_jobs.coco_conversion(spark, folder, allowed=["can"])) == {5: [every[5][0], every[5][2]], 6: []}


def test_entity_tagger_dictionary(spark):
    record = lambda text, spans, answer="accept": ("d", "ann", text, None, None, spans, answer, None)
    rows = [
        record("Sea  Salt and salt", [(0, 9, "ingredient"), (14, 18, "INGREDIENT")]), record(" sea salt!", [(0, 9, "Allergen")]),
        record("sea\tsalt", [(0, 8, "ingredient"), (0, 99, "x"), (3, 3, "x"), (3, 4, "blank")]), record("nuts", [(0, 4, "b"), (0, 4, "a")]),
        record("nuts", [(0, 4, "b"), (0, 4, "a")]), record("salt", [(0, 4, "x")], "reject"), record(None, [(0, 4, "x")]),
    ]
    folder = tempfile.mkdtemp(prefix="tagger-")
    spark.createDataFrame(rows, SCHEMAS["text_annotations"]).write.parquet(f"{folder}/text_annotations.parquet")
    learn = lambda **options: sorted(map(tuple, training.train_entity_tagger(spark, folder, **options).collect()))
    assert learn() == [("nuts", "A", 2, 0.5), ("sea salt", "INGREDIENT", 2, 2 / 3)]
    assert learn(min_support=1) == [("nuts", "A", 2, 0.5), ("salt", "INGREDIENT", 1, 1.0), ("sea salt", "INGREDIENT", 2, 2 / 3)]
