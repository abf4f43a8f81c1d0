"""Models: quality on the test tables and identical predictions after save and load."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from corpusmill.operators.models import MulticlassModel, MultilabelModel
from corpusmill.plans import training
from corpusmill.plans.corpora import build_category_corpus, category_rows, label_vocabulary
from corpusmill.plans.evaluation import category_prf_of


def test_multiclass_accuracy(spark, sf001):
    out = training.train_multiclass(spark, sf001)
    acc = out.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.6


def test_multilabel_quality_and_round_trip(spark, sf001):
    corpus = build_category_corpus(category_rows(spark, sf001)).cache()
    vocab = sorted(r.label for r in label_vocabulary(corpus).collect())
    model = MultilabelModel.fit(corpus.filter("split = 'train'"), vocab)
    path = tempfile.mkdtemp(prefix="model-")
    model.save(path)
    loaded = MultilabelModel.load(path)
    dev = corpus.filter("split = 'dev'").select("pvid", "text", "labels")
    a = {(r.pvid, r.text): r.cats for r in model.score(dev).collect()}
    b = {(r.pvid, r.text): r.cats for r in loaded.score(dev).collect()}
    assert a == b
    micro_f = category_prf_of(loaded.score(dev), "labels", "cats").filter("label = 'MICRO'").first()["f"]
    assert micro_f >= 0.5


def test_multiclass_round_trip(spark, sf0001):
    corpus = build_category_corpus(category_rows(spark, sf0001))
    rows = corpus.withColumn("label", F.col("labels")[0]).cache()
    model = MulticlassModel.fit(rows)
    path = tempfile.mkdtemp(prefix="model-")
    model.save(path)
    before = sorted(tuple(r) for r in model.predict(rows).select("pvid", "text", "predicted", "score").collect())
    after = sorted(tuple(r) for r in MulticlassModel.load(path).predict(rows).select("pvid", "text", "predicted", "score").collect())
    assert before == after
