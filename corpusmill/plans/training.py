"""Training jobs: category models, the entity phrase dictionary, batch scoring and release.

Models are fitted on the train split of the classification corpus, saved,
loaded back and only then applied, so every prediction comes from the stored
model a later job would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.evaluate import release_decision
from corpusmill.operators.models import MulticlassModel, MultilabelModel, learn_phrase_dictionary
from corpusmill.operators.phrases import entities_with_positions, tag_phrases
from corpusmill.operators.scoring import decode_categories
from corpusmill.plans.corpora import build_category_corpus, build_entity_corpus, category_rows, label_vocabulary
from corpusmill.plans.evaluation import category_prf_of, entity_prf_of
from corpusmill.plans.features import cleaned_texts_by_id
from corpusmill.session import work_dir
from corpusmill.sources.files import write_parquet
from corpusmill.sources.tables import read_table


def _category_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return write_parquet(build_category_corpus(category_rows(spark, data_dir)), f"{out_dir}/corpus", partition_by=["split"])


def train_multiclass(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit an exclusive classifier on the train split (first label as class); predict dev."""
    out_dir = out_dir or work_dir(spark, "train_multiclass")
    corpus = _category_corpus(spark, data_dir, out_dir)
    train = corpus.filter(F.col("split") == "train").withColumn("label", F.col("labels")[0])
    MulticlassModel.fit(train).save(f"{out_dir}/model")
    model = MulticlassModel.load(f"{out_dir}/model")
    dev = corpus.filter(F.col("split") == "dev").withColumn("label", F.col("labels")[0])
    predictions = model.predict(dev).select("pvid", "text", "label", "predicted", "score")
    return write_parquet(predictions, f"{out_dir}/dev_predictions")


def fit_multilabel(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, MultilabelModel]:
    """Fit, save and reload the per-label model on the corpus train split."""
    corpus = _category_corpus(spark, data_dir, out_dir)
    # One model is fitted per label.
    labels = [r.label for r in label_vocabulary(corpus).orderBy("label").collect()]
    MultilabelModel.fit(corpus.filter(F.col("split") == "train"), labels).save(f"{out_dir}/model")
    return corpus, MultilabelModel.load(f"{out_dir}/model")


def train_multilabel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit an independent score per label; predict a label set for each dev text."""
    out_dir = out_dir or work_dir(spark, "train_multilabel")
    corpus, model = fit_multilabel(spark, data_dir, out_dir)
    dev = corpus.filter(F.col("split") == "dev").select("pvid", "text", "labels")
    scored = model.score(dev)
    predicted = F.array_sort(F.map_keys(F.map_filter("cats", lambda k, v: v >= 0.5)))
    out = scored.select("pvid", "text", "labels", "cats", predicted.alias("predicted"))
    return write_parquet(out, f"{out_dir}/dev_predictions")


def train_entity_tagger(spark: SparkSession, data_dir: str, min_support: int = 2, out_dir: str | None = None) -> DataFrame:
    """Learn and save the phrase dictionary from accepted span annotations."""
    out_dir = out_dir or work_dir(spark, "train_entity_tagger")
    dictionary = learn_phrase_dictionary(read_table(spark, data_dir, "text_annotations"), min_support)
    return write_parquet(dictionary, f"{out_dir}/dictionary").select("phrase", "label", "support", "precision")


def score_texts(spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every cleaned product text with the saved multi-label model and decode it."""
    out_dir = out_dir or work_dir(spark, "score_texts")
    if model_path is None:
        fit_multilabel(spark, data_dir, out_dir)
        model_path = f"{out_dir}/model"
    model = MultilabelModel.load(model_path)
    cleaned = cleaned_texts_by_id(spark, data_dir)
    scored = model.score(cleaned)
    multiclass, multilabel = decode_categories(F.col("cats"))
    out = scored.select("record_id", "cats", multiclass.alias("multiclass"), multilabel.alias("multilabel"))
    return write_parquet(out, f"{out_dir}/scored")


def score_entities(spark: SparkSession, data_dir: str, targets: tuple[str, ...] = ("ingredient", "allergen"),
                   dictionary_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Record where each target entity of the saved dictionary stands in every cleaned product text.

    Spans with other labels take part in overlaps but are not reported.
    """
    out_dir = out_dir or work_dir(spark, "score_entities")
    if dictionary_path is None:
        train_entity_tagger(spark, data_dir, out_dir=out_dir)
        dictionary_path = f"{out_dir}/dictionary"
    tagged = tag_phrases(cleaned_texts_by_id(spark, data_dir), "text",
                         spark.read.parquet(dictionary_path))
    scored = tagged.select("record_id", entities_with_positions(F.col("spans"), F.col("text"), list(targets)).alias("entities"))
    return write_parquet(scored, f"{out_dir}/entities")


def train_and_release(spark: SparkSession, data_dir: str, threshold: float = 0.8, out_dir: str | None = None) -> DataFrame:
    """Build corpora, train the category model and entity dictionary, evaluate on dev, gate release."""
    out_dir = out_dir or work_dir(spark, "train_and_release")
    corpus, model = fit_multilabel(spark, data_dir, f"{out_dir}/categories")
    entity_corpus = write_parquet(build_entity_corpus(spark, data_dir), f"{out_dir}/entity_corpus",
                                  partition_by=["split"])
    dictionary = write_parquet(learn_phrase_dictionary(read_table(spark, data_dir, "text_annotations")),
                               f"{out_dir}/dictionary")

    cat_dev = model.score(corpus.filter(F.col("split") == "dev").select("pvid", "text", "labels"))
    cats_micro_f = category_prf_of(cat_dev, "labels", "cats", 0.5).filter(F.col("label") == "MICRO").first()["f"]

    ent_dev = entity_corpus.filter(F.col("split") == "dev").select("text", "ents")
    rows = tag_phrases(ent_dev, "text", dictionary, "pred")
    ents_f = entity_prf_of(rows, "ents", "pred").filter(F.col("label") == "ALL").first()["f"]

    result = spark.createDataFrame([(cats_micro_f, ents_f)], "cats_micro_f double, ents_f double")
    result = result.select("cats_micro_f", "ents_f", release_decision(
        F.col("cats_micro_f"), F.col("ents_f"), F.lit(True), threshold).alias("release"))
    metrics = result.select(F.to_json(F.struct(F.struct("cats_micro_f", "ents_f").alias("performance"))).alias("value"))
    metrics.coalesce(1).write.mode("overwrite").text(f"{out_dir}/metrics")
    if result.first()["release"]:
        model.save(f"{out_dir}/registry/{model.name}/{model.version}")
    return result
