"""Jobs that find what people should look at before the next training or release.

* ``prediction_changes``  - what a new model run decides differently from the current one.
* ``annotator_agreement`` - how far annotators agree on the spans of texts they share.
* ``label_error_search``  - labels contradicted by a model that never saw them.
* ``request_drift``       - how many words sent for scoring the training corpus does not know.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import letter_runs
from corpusmill.operators.clean import Translator, identity_translator, sanitize_text
from corpusmill.operators.models import MulticlassModel
from corpusmill.operators.scoring import top_entry_first_in_order, validate_requests
from corpusmill.plans.corpora import category_rows, label_vocabulary
from corpusmill.plans.serving import sanitized_texts
from corpusmill.session import spread, work_dir
from corpusmill.sources.files import write_parquet
from corpusmill.sources.tables import SPAN, read_table

# Hashed term features of the models that only look for doubtful labels.
FOLD_FEATURES = 1 << 14


def prediction_changes(spark: SparkSession, data_dir: str, old_run: int | None = None, new_run: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Product variants whose category or entity spans differ between two runs (default: the two smallest run ids).

    A report tells how many variants were compared and how many only one run scored.
    """
    out_dir = out_dir or work_dir(spark, "prediction_changes")
    scores = read_table(spark, data_dir, "model_scores")
    runs = [r.run_id for r in scores.select("run_id").distinct().orderBy("run_id").limit(2).collect()] + [None, None]
    old_run, new_run = (runs[0] if old_run is None else old_run), (runs[1] if new_run is None else new_run)

    top = top_entry_first_in_order(F.map_filter("cats", lambda label, score: score.isNotNull()))
    spans = F.array_distinct(F.array_compact(F.coalesce("ents", F.array().cast(f"array<{SPAN}>"))))
    decided = F.struct(F.lower(top["key"]).alias("category"), spans.alias("spans"))
    in_run = lambda run: F.first(F.when(F.col("run_id") == F.lit(run), decided), ignorenulls=True)
    both = write_parquet(scores.filter(F.col("run_id").isin(old_run, new_run)).groupBy("pvid").agg(
        in_run(old_run).alias("old"), in_run(new_run).alias("new")), f"{out_dir}/decisions")
    both.agg(F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("compared"),
             F.count_if(F.col("new").isNull()).alias("only_old"), F.count_if(F.col("old").isNull()).alias("only_new")
             ).write.mode("overwrite").json(f"{out_dir}/report")

    only = lambda a, b: F.sort_array(F.array_except(f"{a}.spans", f"{b}.spans"))
    changes = both.filter(F.col("old").isNotNull() & F.col("new").isNotNull()).select(
        "pvid", F.col("old.category").alias("old_category"), F.col("new.category").alias("new_category"),
        only("old", "new").alias("lost"), only("new", "old").alias("gained"))
    return changes.filter(~F.col("old_category").eqNullSafe(F.col("new_category")) | (F.size("lost") + F.size("gained") > 0))


def annotator_agreement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shared texts, spans and equal spans of every pair of annotators; writes the texts on which spans differ.

    Pairs are formed inside a text's row, which holds each of its annotators once.
    """
    out_dir = out_dir or work_dir(spark, "annotator_agreement")
    rows = read_table(spark, data_dir, "text_annotations").filter(
        (F.col("answer") == "accept") & F.col("text").isNotNull() & F.col("_session_id").isNotNull())
    fits = lambda s: F.coalesce((s["start"] >= 0) & (s["start"] < s["end"]) & (s["end"] <= F.length("text")) & s["label"].isNotNull(), F.lit(False))
    spans = F.transform(F.filter("spans", fits), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.upper(s["label"]).alias("label")))
    marked = rows.select("text", F.col("_session_id").alias("annotator"), F.explode_outer(spans).alias("span")).groupBy(
        "text", "annotator").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    shared = write_parquet(marked.groupBy("text").agg(F.sort_array(F.collect_list(F.struct("annotator", "spans"))).alias("marks"))
                           .filter(F.size("marks") > 1), f"{out_dir}/shared")
    shared.filter(F.size(F.array_distinct(F.transform("marks", lambda m: m["spans"]))) > 1).write.mode("overwrite").parquet(
        f"{out_dir}/to_settle")

    pairs = shared.select("marks", F.explode("marks").alias("a")).select(
        "a", F.explode(F.filter("marks", lambda b: b["annotator"] > F.col("a.annotator"))).alias("b"))
    counts = pairs.groupBy(F.col("a.annotator").alias("annotator_a"), F.col("b.annotator").alias("annotator_b")).agg(
        F.count(F.lit(1)).alias("texts"), F.sum(F.size("a.spans")).alias("spans_a"), F.sum(F.size("b.spans")).alias("spans_b"),
        F.sum(F.size(F.array_intersect("a.spans", "b.spans"))).alias("matched"))
    return counts.withColumn("f", F.try_divide(2.0 * F.col("matched"), F.col("spans_a") + F.col("spans_b")))


def label_error_search(spark: SparkSession, data_dir: str, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Score every labelled row with a model of the other folds and suggest a label that fits better; writes the suspects.

    A label is suggested when it has the highest score among those that reach their bar, the
    label's mean score over the rows that list it.  Equal texts share a fold.
    """
    out_dir = out_dir or work_dir(spark, "label_error_search")
    fold = F.pmod(F.xxhash64(F.lit(42), "text"), F.lit(folds)).cast("int")
    rows = write_parquet(category_rows(spark, data_dir).withColumn("fold", fold), f"{out_dir}/rows")
    vocabulary = [r.label for r in label_vocabulary(rows).orderBy("label").collect()]
    unscored = F.create_map().cast("map<string,double>")

    def score_fold(k: int) -> DataFrame:
        held = rows.filter(F.col("fold") == k)
        pairs = rows.filter(F.col("fold") != k).select("text", F.explode(F.array_distinct("labels")).alias("label"))
        if pairs.select("label").distinct().limit(2).count() < 2:
            # Nothing to tell apart; no label gets a score.
            return held.withColumn("_scores", unscored)
        return MulticlassModel.fit(pairs, num_features=FOLD_FEATURES).score(held, out_col="_scores")

    # The fits are independent, so their jobs may run side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(score_fold, range(folds)))
    cats = F.map_from_entries(F.array(*(F.struct(F.lit(v), F.coalesce(F.try_element_at("_scores", F.lit(v)), F.lit(0.0))) for v in vocabulary))
                              ) if vocabulary else F.col("_scores")
    scored = write_parquet(scored.select("pvid", "text", "labels", "fold", cats.alias("cats")), f"{out_dir}/scored")

    own = scored.select("cats", F.explode(F.array_distinct("labels")).alias("label"))
    bars = own.groupBy("label").agg(F.avg(F.element_at("cats", F.col("label"))).alias("bar"))
    bars = bars.agg(F.map_from_entries(F.collect_list(F.struct("label", "bar")))).scalar()
    reached = lambda e: e["value"] >= F.element_at(F.col("_bars"), e["key"]) - 1e-9
    best = F.array_min(F.transform(F.filter(F.map_entries("cats"), reached), lambda e: F.struct((-e["value"]).alias("v"), e["key"].alias("label"))))
    found = scored.withColumn("_bars", bars).withColumn("suggested", best["label"]).drop("_bars")
    found = found.withColumn("suspect", F.col("suggested").isNotNull() & ~F.array_contains("labels", F.coalesce("suggested", F.lit(""))))
    found = write_parquet(found, f"{out_dir}/checked")
    found.filter("suspect").write.mode("overwrite").parquet(f"{out_dir}/suspects")
    return found.select("pvid", "text", "labels", "fold", "cats", "suggested", "suspect")


def request_drift(spark: SparkSession, data_dir: str, translator: Translator = identity_translator,
                  out_dir: str | None = None) -> DataFrame:
    """Unknown words among the texts of valid requests, per month and request language.

    A word is known when a text of the classification corpus holds it.
    """
    out_dir = out_dir or work_dir(spark, "request_drift")
    requests = validate_requests(read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])).filter("valid")
    requests = write_parquet(requests.select("request_id", F.trunc("received_at", "month").alias("month"), "language", "texts"),
                             f"{out_dir}/requests")
    group = ["month", "language"]
    sent = requests.groupBy(*group).agg(F.count(F.lit(1)).alias("requests"), F.sum(F.size("texts")).alias("texts"))

    texts = sanitized_texts(requests, translator, f"{out_dir}/translations").join(requests.select("request_id", "month"), "request_id")
    words_of = lambda df, *cols: df.select(*cols, F.explode(letter_runs("sanitized")).alias("word"))
    words = words_of(texts, *group).groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))
    corpus = spread(category_rows(spark, data_dir).select("text").distinct()).select(sanitize_text("text").alias("sanitized"))
    known = words_of(corpus).distinct().withColumn("known", F.lit(True))
    counted = words.join(known, "word", "left").groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown_words"))
    out = sent.join(counted, (F.col("month") == F.col("_month")) & (F.col("language") == F.col("_language")), "left")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return out.select(*group, "requests", "texts", number("words"), number("unknown_words"),
                      F.try_divide("unknown_words", "words").alias("unknown_share"))
