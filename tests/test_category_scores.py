"""Counts and AUC per label on small hand-made rows."""

from __future__ import annotations

import pytest

from corpusmill.operators.annotations import image_url_from_coco
from corpusmill.plans.evaluation import category_prf_of


def test_labels_without_a_score_count_as_zero(spark):
    rows = spark.createDataFrame([
        (["A"], {"A": 0.9, "B": 0.2}), (["A", "C"], {"A": 0.4}), (["B"], {"A": 0.4, "B": 0.7}), (["B"], {}),
    ], "labels array<string>, cats map<string,double>")
    found = {r["label"]: r for r in category_prf_of(rows, "labels", "cats").collect()}
    assert {k: (r["tp"], r["fp"], r["fn"]) for k, r in found.items() if k != "MACRO"} == {
        "A": (1, 0, 1), "B": (1, 0, 1), "C": (0, 0, 1), "MICRO": (2, 0, 3)}
    # A: positives 0.9, 0.4 against 0.4, 0; B: 0.7, 0 against 0.2, 0; C: 0 against three times 0.
    assert [found[k]["auc"] for k in "ABC"] == pytest.approx([3.5 / 4, 2.5 / 4, 0.5])


def test_many_labels_in_a_row(spark):
    names = [f"L{i}" for i in range(500)]
    rows = spark.createDataFrame([(names, {n: 0.6 for n in names}), (names[:1], {})],
                                 "labels array<string>, cats map<string,double>")
    found = category_prf_of(rows, "labels", "cats")
    assert found.filter("label like 'L%' and tp = 1 and fp = 0").count() == 500


def test_image_url_keeps_all_after_the_host(spark):
    from pyspark.sql import functions as F

    urls = ["https://host/a/b.jpg", "https://host/", "https://host", "a/b", None]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(image_url_from_coco(F.col("url"), "p/")).collect()
    assert [r[0] for r in found] == ["p/a/b.jpg", "p/", "p/", "p/", None]
