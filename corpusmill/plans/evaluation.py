"""Evaluation jobs: model output against ground truth, per row, per market, per label and per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators import evaluate as E
from corpusmill.operators.scoring import decode_categories as decode_expr
from corpusmill.operators.scoring import map_entities as map_entities_expr
from corpusmill.operators.scoring import span_texts, top_entry_first_in_order, top_entry_smallest_key
from corpusmill.plans.corpora import ENTITY_TYPES, build_entity_corpus, category_rows
from corpusmill.plans.labelling import labelled_rows
from corpusmill.sources.tables import read_table


def run_scores(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Model scores of one run (default: the smallest run id present)."""
    scores = read_table(spark, data_dir, "model_scores")
    if run_id is None:
        run_id = scores.agg(F.min("run_id")).first()[0]
    return scores.filter(F.col("run_id") == F.lit(run_id))


def first_market(spark: SparkSession, data_dir: str, pvids: DataFrame) -> DataFrame:
    """For each of ``pvids``, the listing market of its product text row with the lowest record_id."""
    pt = read_table(spark, data_dir, "product_texts").select("pvid", "record_id", "market").join(pvids, "pvid", "left_semi")
    return pt.groupBy("pvid").agg(F.min(F.struct("record_id", "market")).alias("_m")) \
        .select("pvid", F.col("_m.market").alias("market"))


def scored_category_rows(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Kept corpus rows joined to one run's non-null category scores."""
    scores = run_scores(spark, data_dir, run_id).filter(F.col("cats").isNotNull()).select("pvid", "cats")
    return category_rows(spark, data_dir).join(scores, "pvid")


def dev_evaluation(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Per-row label recall of labels predicted above the floor, with the source market."""
    rows = scored_category_rows(spark, data_dir, run_id)
    rows = rows.withColumn("predicted", E.labels_above_floor(F.col("cats")))
    scored = run_scores(spark, data_dir, run_id).filter(F.col("cats").isNotNull()).select("pvid")
    rows = rows.join(first_market(spark, data_dir, scored), "pvid", "left")
    return rows.select("pvid", "text", "market", "labels", "predicted",
                       E.label_recall(F.col("labels"), F.col("predicted")).alias("accuracy"))


def errors_by_market(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Rows whose true labels were all missed, per market, with all rows of the market."""
    ev = dev_evaluation(spark, data_dir, run_id)
    return ev.groupBy("market").agg(F.count_if(F.col("accuracy") == 0).alias("errors"),
                                    F.count(F.lit(1)).alias("rows"))


def accuracy_by_label(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Mean row accuracy per true label over distinct (label, accuracy, text) triples."""
    ev = dev_evaluation(spark, data_dir, run_id)
    triples = ev.select(F.explode(F.array_distinct("labels")).alias("label"), "accuracy", "text").distinct()
    return triples.groupBy("label").agg(F.avg("accuracy").alias("mean_accuracy"), F.count(F.lit(1)).alias("triples"))


def entity_evaluation(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Predicted entity phrases against ground truth per row and type, as an overlap percentage."""
    truth = read_table(spark, data_dir, "entity_truth")
    scores = run_scores(spark, data_dir, run_id).filter(F.col("ents").isNotNull()).select("pvid", "ents")
    rows = truth.join(scores, "pvid")
    per_type = F.explode(F.array(*[
        F.struct(F.lit(col).alias("entity_type"), E.clean_phrases(F.col(col)).alias("gt"),
                 span_texts(F.col("ents"), F.col("text"), [label]).alias("found"))
        for col, label in ENTITY_TYPES.items()])).alias("t")
    out = rows.select("pvid", "market", per_type).select("pvid", "market", "t.*")
    return out.withColumn("overlap", E.overlap_percentage(F.col("gt"), F.col("found")))


def overlap_distribution(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Ten-bin histogram of overlap per entity type, with each bin's share."""
    ev = entity_evaluation(spark, data_dir, run_id).filter(F.col("overlap").isNotNull())
    binned = ev.select("entity_type", F.least(F.floor(F.col("overlap") / 10) + 1, F.lit(10)).cast("int").alias("bin"))
    counts = binned.groupBy("entity_type", "bin").agg(F.count(F.lit(1)).alias("rows"))
    types = binned.select("entity_type").distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(10))))
    full = types.join(counts, ["entity_type", "bin"], "left").fillna(0, ["rows"])
    totals = binned.groupBy("entity_type").agg(F.count(F.lit(1)).alias("_total"))
    return full.join(totals, "entity_type").select(
        "entity_type", "bin", F.col("rows").cast("long"), (F.col("rows") / F.col("_total")).alias("share"))


def mismatched_rows(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Evaluation rows whose phrase sets differ, with missing, extra, gt and found."""
    ev = entity_evaluation(spark, data_dir, run_id)
    differ = F.array_sort(F.array_distinct("gt")) != F.array_sort(F.array_distinct("found"))
    return ev.filter(differ).select(
        "pvid", "entity_type",
        F.array_sort(F.array_except("gt", "found")).alias("missing"),
        F.array_sort(F.array_except("found", "gt")).alias("extra"),
        "gt", "found")


def set_mismatches(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Rows whose ground-truth and found phrases differ as sets, with what is missing and extra."""
    return mismatched_rows(spark, data_dir, run_id).select("pvid", "entity_type", "missing", "extra")


def overlap_by_market(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Mean overlap per market and entity type, lowest first."""
    ev = entity_evaluation(spark, data_dir, run_id).filter(F.col("overlap").isNotNull())
    return ev.groupBy("market", "entity_type").agg(F.avg("overlap").alias("mean_overlap"),
                                                   F.count(F.lit(1)).alias("rows")).orderBy("mean_overlap")


def string_similarity(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Similarity ratio of the joined ground-truth and found phrases of each mismatched row."""
    mism = mismatched_rows(spark, data_dir, run_id)
    a = F.array_join("gt", ", ")
    b = F.array_join("found", ", ")
    return mism.select("pvid", "entity_type", E.similarity_ratio_udf(a, b).alias("ratio"))


def category_prf(spark: SparkSession, data_dir: str, run_id: int | None = None, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F and AUC per label of category predictions, with micro and macro rows."""
    rows = scored_category_rows(spark, data_dir, run_id)
    return category_prf_of(rows, "labels", "cats", threshold)


def category_prf_of(rows: DataFrame, labels_col: str, cats_col: str, threshold: float = 0.5) -> DataFrame:
    """Per-label and summary P/R/F (and AUC) of ``cats`` scores against ``labels``."""
    by_score = E.count_by_score(rows, labels_col, cats_col)
    counts = E.per_label_counts(by_score, threshold)
    auc = E.auc_per_label(by_score)
    per_label = counts.join(auc, "label", "left").select("label", "tp", "fp", "fn",
                                                         *E.prf(F.col("tp"), F.col("fp"), F.col("fn")), "auc")
    micro = counts.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")).select(
        F.lit("MICRO").alias("label"), F.col("tp").cast("long"), F.col("fp").cast("long"), F.col("fn").cast("long"),
        *E.prf(F.col("tp"), F.col("fp"), F.col("fn")), F.lit(None).cast("double").alias("auc"))
    macro = per_label.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                          F.avg("f").alias("f")).select(
        F.lit("MACRO").alias("label"), F.lit(None).cast("long").alias("tp"), F.lit(None).cast("long").alias("fp"),
        F.lit(None).cast("long").alias("fn"), "precision", "recall", "f", F.lit(None).cast("double").alias("auc"))
    return per_label.unionByName(micro).unionByName(macro)


def label_thresholds(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The score cut-off with the best F-score for each label, beside the F-score at 0.5."""
    return E.best_thresholds(E.count_by_score(scored_category_rows(spark, data_dir, run_id), "labels", "cats"))


def label_confusion(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """How often the model's top label is which, for each first true label; null scores never win."""
    rows = scored_category_rows(spark, data_dir, run_id)
    top = top_entry_first_in_order(F.map_filter("cats", lambda label, score: score.isNotNull()))
    counts = rows.select(F.col("labels")[0].alias("actual"), top["key"].alias("predicted")).groupBy("actual", "predicted").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("actual")))


def entity_prf(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """P/R/F of predicted entity spans against the entity corpus spans, per label and overall."""
    gold = build_entity_corpus(spark, data_dir).select("pvid", "ents")
    scores = run_scores(spark, data_dir, run_id).select("pvid", F.col("ents").alias("pred"))
    rows = gold.join(scores, "pvid")
    return entity_prf_of(rows, "ents", "pred")


def entity_prf_of(rows: DataFrame, gold_col: str, pred_col: str) -> DataFrame:
    """Exact-match span P/R/F from per-row gold and predicted span arrays (sets within a row)."""
    def as_set(c):
        return F.array_distinct(F.transform(F.coalesce(F.col(c), F.array()), lambda s: F.struct(
            s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"), s["label"].alias("label"))))

    g = as_set(gold_col)
    p = as_set(pred_col)
    tagged = rows.select(F.explode(F.concat(
        F.transform(F.array_intersect(g, p), lambda s: F.struct(s["label"].alias("label"), F.lit("tp").alias("k"))),
        F.transform(F.array_except(p, g), lambda s: F.struct(s["label"].alias("label"), F.lit("fp").alias("k"))),
        F.transform(F.array_except(g, p), lambda s: F.struct(s["label"].alias("label"), F.lit("fn").alias("k"))),
    )).alias("x")).select("x.label", "x.k")
    counts = tagged.groupBy(F.coalesce(F.col("label"), F.lit("")).alias("label")).agg(
        F.count_if(F.col("k") == "tp").alias("tp"), F.count_if(F.col("k") == "fp").alias("fp"),
        F.count_if(F.col("k") == "fn").alias("fn"))
    overall = counts.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")) \
        .select(F.lit("ALL").alias("label"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "fn")])
    both = counts.unionByName(overall)
    return both.select("label", "tp", "fp", "fn", *E.prf(F.col("tp"), F.col("fp"), F.col("fn")))


def release_gate(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per run: may the model be released? Every headline metric present must exceed the threshold."""
    runs = E.parse_metrics(read_table(spark, data_dir, "run_metrics"))
    return runs.select("run_id", "model_name", "readable", "cats_micro_f", "ents_f",
                       E.release_decision(F.col("cats_micro_f"), F.col("ents_f"), F.col("readable"), threshold)
                       .alias("release"))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity-type p, r and f of each run as percentages, long form."""
    runs = E.parse_metrics(read_table(spark, data_dir, "run_metrics")).filter("readable")
    per_type = runs.select("run_id", F.explode(F.try_variant_get(F.col("_doc"), "$.performance.ents_per_type",
                                                                  "map<string,variant>")).alias("entity_type", "m"))
    measures = per_type.select("run_id", "entity_type", F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), E.number_at(F.col("m"), f"$.{k}").alias("v")) for k in ("p", "r", "f")
    ])).alias("x")).select("run_id", "entity_type", "x.measure", "x.v")
    return measures.filter(F.col("v").isNotNull()).select(
        "run_id", "entity_type", "measure", (F.col("v") * 100).alias("value")).orderBy("run_id", "entity_type", "measure")


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top label and multi-label list decoded from every non-empty category score map."""
    scores = read_table(spark, data_dir, "model_scores").filter(F.col("cats").isNotNull() & (F.size("cats") > 0))
    multiclass, multilabel = decode_expr(F.col("cats"))
    return scores.select("pvid", "run_id", multiclass.alias("multiclass"), multilabel.alias("multilabel"))


def map_entities(spark: SparkSession, data_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Predicted spans as entity lists keyed by mapped names over each pvid's ground-truth text."""
    scores = read_table(spark, data_dir, "model_scores").filter(F.col("ents").isNotNull())
    texts = read_table(spark, data_dir, "entity_truth").groupBy("pvid").agg(F.min("text").alias("text"))
    rows = scores.join(texts, "pvid").filter(F.col("text").isNotNull())
    return rows.select("pvid", "run_id", map_entities_expr(F.col("ents"), F.col("text"), mapping).alias("entities"))


def annotation_queue(spark: SparkSession, data_dir: str, k: int = 100, run_id: int | None = None) -> DataFrame:
    """The ``k`` unlabelled product variants whose top score is closest to 0.5."""
    labelled = labelled_rows(spark, data_dir).filter(F.size("labels") > 0).select("pvid").distinct()
    cands = run_scores(spark, data_dir, run_id).filter(F.col("cats").isNotNull() & (F.size("cats") > 0))
    cands = cands.join(labelled, "pvid", "left_anti")
    top = top_entry_smallest_key(F.col("cats"))
    scored = cands.select("pvid", top["key"].alias("top_label"), top["value"].alias("top_score")) \
        .withColumn("certainty", F.abs(F.col("top_score") - F.lit(0.5)))
    picked = scored.orderBy("certainty", "pvid").limit(k)
    # The window runs over at most k rows that the limit already brought together.
    return picked.select(F.row_number().over(Window.orderBy("certainty", "pvid")).cast("int").alias("rank"),
                         "pvid", "top_label", "top_score", "certainty")
