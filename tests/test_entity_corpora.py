"""Entity corpora from ground truth and from annotations; the annotations are made up for the tests."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

from corpusmill.plans import corpora
from corpusmill.sources.tables import SCHEMAS


def test_span_categories_split_the_entities(spark, sf001):
    """Both lists together are the entities of the plain corpus."""
    rows = lambda found, spans: Counter((r.pvid, r.text, tuple(sorted(map(tuple, spans(r))))) for r in found)
    plain = rows(corpora.entity_corpus_build(spark, sf001).collect(), lambda r: r.ents)
    found = corpora.span_corpus_build(spark, sf001).collect()
    assert rows(found, lambda r: r.ents + r.sc) == plain
    assert {s.label for r in found for s in r.sc} == {"INGREDIENT"} and {s.label for r in found for s in r.ents} == {"ALLERGEN"}
    assert all(spans == sorted(spans) for r in found for spans in (r.ents, r.sc))
    assert sum(r.split == "dev" for r in found) == math.ceil(0.3 * len(found))
    unmoved = corpora.span_corpus_build(spark, sf001, span_cats=()).collect()
    assert rows(unmoved, lambda r: r.ents) == plain and all(r.sc == [] for r in unmoved)


def test_annotations_of_one_text_are_put_together(spark):
    record = lambda text, spans, annotator="ann", answer="accept": ("d", annotator, text, None, None, spans, answer, None)
    rows = [
        record("Milk and nuts", [(0, 4, "allergen"), (9, 13, "Allergen")]),
        record("Milk and nuts", [(0, 4, "ALLERGEN"), (9, 99, "x"), (5, 5, "x"), (-1, 3, "x"), (None, 3, "x"), (0, 3, None), None], "bob"),
        record("Milk and nuts", [(0, 8, "phrase")], None), record("Milk and nuts", [(5, 13, "rejected")], "eve", "reject"),
        record("ties", [(0, 4, "b"), (0, 4, "a")]), record("none", []), record("none", None), record(None, [(0, 1, "x")]),
    ]
    folder = tempfile.mkdtemp(prefix="annotations-")
    spark.createDataFrame(rows + rows, SCHEMAS["text_annotations"]).write.parquet(f"{folder}/text_annotations.parquet")
    found = {r.text: ([tuple(s) for s in r.ents], r.annotators) for r in corpora.annotation_corpus_build(spark, folder).collect()}
    assert found == {"Milk and nuts": ([(0, 8, "PHRASE", "Milk and"), (9, 13, "ALLERGEN", "nuts")], 2),
                     "ties": ([(0, 4, "A", "ties")], 1), "none": ([], 1)}


def test_annotation_corpus_split(spark, sf001):
    found = corpora.annotation_corpus_build(spark, sf001).collect()
    assert len({r.text for r in found}) == len(found)
    assert sum(r.split == "dev" for r in found) == math.ceil(0.3 * len(found))
