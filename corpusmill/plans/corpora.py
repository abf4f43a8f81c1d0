"""Corpus jobs: classification and entity corpora with stratified splits, tokens, tagging.

Split sizes are exact and independent of partitioning: the per-stratum quotas
are computed from counts, and rows are drawn by a seeded hash rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.corpus import (
    encode_categories,
    lowered_tokens,
    match_own_phrases,
    resolve_overlaps,
    token_offsets,
    token_table,
    with_span_text,
)
from corpusmill.operators.phrases import tag_phrases
from corpusmill.operators.split import iterative_split, stratified_split
from corpusmill.plans.labelling import has_text, labelled_rows
from corpusmill.session import spread, work_dir
from corpusmill.sources.files import read_jsonl, write_jsonl, write_parquet
from corpusmill.sources.tables import read_table

ENTITY_TYPES = {"allergen": "ALLERGEN", "ingredient": "INGREDIENT"}
SENTINEL = "None"


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows usable for the classification corpus: text present, at least one label."""
    return labelled_rows(spark, data_dir).filter(has_text() & (F.size("labels") > 0)).select("pvid", "text", "labels")


def label_vocabulary(rows: DataFrame, labels_col: str = "labels") -> DataFrame:
    """Distinct labels over all label lists."""
    return rows.select(F.explode(labels_col).alias("label")).distinct()


def build_category_corpus(rows: DataFrame, dev_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Encode categories over the vocabulary and split 70/30 stratified by first label."""
    # Every row's map holds the whole vocabulary, so it may as well be one value of the query.
    vocabulary = label_vocabulary(rows).agg(F.array_sort(F.collect_list("label"))).scalar()
    split = stratified_split(rows.withColumn("stratum", F.col("labels")[0]), "stratum", dev_ratio, seed)
    encoded = split.withColumn("_vocabulary", vocabulary)
    return encoded.select("pvid", "text", "labels", encode_categories(F.col("labels"), F.col("_vocabulary")).alias("cats"),
                          "stratum", "split")


def corpus_build(spark: SparkSession, data_dir: str, dev_ratio: float = 0.3, seed: int = 42,
                 out_dir: str | None = None) -> DataFrame:
    """Build and write the text-classification corpus (train and dev splits, vocabulary)."""
    out_dir = out_dir or work_dir(spark, "corpus_build")
    rows = category_rows(spark, data_dir)
    label_vocabulary(rows).write.mode("overwrite").json(f"{out_dir}/vocabulary")
    stored = write_parquet(build_category_corpus(rows, dev_ratio, seed), f"{out_dir}/corpus", partition_by=["split"])
    return stored.select("pvid", "text", "labels", "cats", "stratum", "split")


CORPUS_SCHEMA = "pvid string, text string, labels array<string>, cats map<string,double>, stratum string"


def corpus_leakage_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Texts of the written classification corpus with their rows in train and dev.

    Both splits are written as JSON lines and read back; a line that cannot be read stops the audit.
    The share of dev rows whose text is also in train goes to a report.
    """
    out_dir = out_dir or work_dir(spark, "corpus_leakage_audit")
    corpus = corpus_build(spark, data_dir, out_dir=out_dir)
    write_jsonl(corpus, f"{out_dir}/json", partition_by=["split"])
    counts = write_parquet(leaked_texts(spark, f"{out_dir}/json"), f"{out_dir}/texts")
    dev_rows = F.sum("dev_rows")
    counts.agg(F.try_divide(F.sum(F.when(F.col("leaked"), F.col("dev_rows")).otherwise(0)), dev_rows).alias("leaked_share"),
               dev_rows.alias("dev_rows")).write.mode("overwrite").json(f"{out_dir}/report")
    return counts


def leaked_texts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per text in each split of a corpus stored as JSON lines below ``path``."""
    rows = read_jsonl(spark, path, f"{CORPUS_SCHEMA}, split string", damaged_col="_damaged")
    intact = F.when(F.col("_damaged").isNotNull(), F.raise_error(F.concat(F.lit("unreadable corpus line: "), "_damaged"))).otherwise(F.col("text"))
    counts = rows.groupBy(intact.alias("text")).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "dev").alias("dev_rows"))
    return counts.select("text", "train_rows", "dev_rows", (F.col("train_rows") + F.col("dev_rows")).alias("total_rows"),
                         ((F.col("train_rows") > 0) & (F.col("dev_rows") > 0)).alias("leaked"))


def entity_phrases(col: str, label: str):
    """Distinct phrases of one ground-truth list column as ``struct(label, phrase)``; sentinels removed."""
    cleaned = F.array_distinct(F.filter(F.coalesce(F.col(col), F.array().cast("array<string>")),
                                        lambda x: x.isNotNull() & (x != F.lit(SENTINEL))))
    return F.transform(cleaned, lambda p: F.struct(F.lit(label).alias("label"), p.alias("phrase")))


def entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ground truth with each row's own phrases found in its text as spans."""
    df = read_table(spark, data_dir, "entity_truth")
    phrases = F.concat(*[entity_phrases(c, lab) for c, lab in ENTITY_TYPES.items()])
    stratum = sum(F.when(F.size(entity_phrases(c, lab)) > 0, 1).otherwise(0) for c, lab in ENTITY_TYPES.items())
    staged = spread(df).withColumn("_offsets", token_offsets("text"))
    staged = staged.withColumn("_lowered", lowered_tokens(F.col("_offsets")))
    spans = match_own_phrases(F.col("_offsets"), F.col("_lowered"), phrases)
    return staged.select("pvid", "market", "text", "allergen", "ingredient",
                         with_span_text(spans, F.col("text")).alias("ents"), stratum.cast("int").alias("stratum"))


def build_entity_corpus(spark: SparkSession, data_dir: str, dev_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    return stratified_split(entity_rows(spark, data_dir), "stratum", dev_ratio, seed)


def entity_corpus_build(spark: SparkSession, data_dir: str, dev_ratio: float = 0.3, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Build and write the entity corpus: ground-truth phrases marked as spans, split 70/30."""
    out_dir = out_dir or work_dir(spark, "entity_corpus_build")
    corpus = build_entity_corpus(spark, data_dir, dev_ratio, seed)
    stored = write_parquet(corpus, f"{out_dir}/corpus", partition_by=["split"])
    return stored.select("pvid", "text", "ents", "stratum", "split")


def span_corpus_build(spark: SparkSession, data_dir: str, span_cats: tuple[str, ...] = ("ingredient",), dev_ratio: float = 0.3,
                      seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Build and write the entity corpus with the types of ``span_cats`` as span categories in ``sc``."""
    out_dir = out_dir or work_dir(spark, "span_corpus_build")
    moved = lambda s: F.coalesce(F.lower(s["label"]).isin([c.lower() for c in span_cats]), F.lit(False))
    corpus = build_entity_corpus(spark, data_dir, dev_ratio, seed).select(
        "pvid", "text", F.filter("ents", lambda s: ~moved(s)).alias("ents"), F.filter("ents", moved).alias("sc"), "split")
    return write_parquet(corpus, f"{out_dir}/corpus", partition_by=["split"]).select("pvid", "text", "ents", "sc", "split")


def annotation_corpus_build(spark: SparkSession, data_dir: str, dev_ratio: float = 0.3, seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """Build and write an entity corpus from accepted annotations, one document per text.

    The spans of all annotators are put together; overlaps resolve as in dictionary tagging.
    """
    out_dir = out_dir or work_dir(spark, "annotation_corpus_build")
    rows = read_table(spark, data_dir, "text_annotations").filter((F.col("answer") == "accept") & F.col("text").isNotNull())
    fits = lambda s: F.coalesce((s["start"] >= 0) & (s["start"] < s["end"]) & (s["end"] <= F.length("text")) & s["label"].isNotNull(), F.lit(False))
    spans = F.transform(F.filter("spans", fits), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.upper(s["label"]).alias("label")))
    # Sets of spans and annotators stay small however often a text was annotated.
    texts = rows.select("text", F.col("_session_id").alias("annotator"), F.explode_outer(spans).alias("span")).groupBy("text").agg(
        F.collect_set("span").alias("spans"), F.count_distinct("annotator").alias("annotators"))
    split = stratified_split(texts.withColumn("_all", F.lit(0)), "_all", dev_ratio, seed, key_cols=["text"])
    corpus = split.select("text", with_span_text(resolve_overlaps(F.col("spans")), F.col("text")).alias("ents"), "annotators", "split")
    return write_parquet(corpus, f"{out_dir}/corpus", partition_by=["split"]).select("text", "ents", "annotators", "split")


def multilabel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with text; rows without labels stay, unlabelled."""
    return labelled_rows(spark, data_dir).filter(has_text()).select("pvid", "text", "labels")


def multilabel_corpus_build(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Split multi-label texts 70/30 by iterative stratification and write both splits."""
    out_dir = out_dir or work_dir(spark, "multilabel_corpus_build")
    split = iterative_split(multilabel_rows(spark, data_dir), "labels", {"train": 0.7, "dev": 0.3}, seed)
    stored = write_parquet(split, f"{out_dir}/corpus", partition_by=["split"])
    return stored.select("pvid", "text", "labels", "split")


def repeated_multilabel_split(spark: SparkSession, data_dir: str, n_splits: int = 10, test_size: float = 0.3,
                              train_size: float = 0.7, seed: int = 42) -> DataFrame:
    """Iterative stratified split repeated ``n_splits`` times with fresh shuffles.

    Fails when no row has two or more labels, as the target is then not multi-label.
    """
    rows = multilabel_rows(spark, data_dir)
    if rows.filter(F.size(F.array_distinct("labels")) >= 2).limit(1).count() == 0:
        raise ValueError("no row has two or more labels: not a multi-label target")
    total = test_size + train_size
    ratios = {"train": train_size / total, "dev": test_size / total}
    return iterative_split(rows, "labels", ratios, seed, repeats=n_splits).select(
        F.col("split_no").cast("int"), "pvid", "text", "labels", "split")


def split_audit(spark: SparkSession, data_dir: str, dev_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Rows per stratum in train and dev of the classification corpus, plus totals."""
    rows = category_rows(spark, data_dir).select("pvid", "text", "labels", F.col("labels")[0].alias("stratum"))
    corpus = stratified_split(rows, "stratum", dev_ratio, seed)
    counts = corpus.groupBy("stratum").agg(F.count_if(F.col("split") == "train").alias("train"),
                                           F.count_if(F.col("split") == "dev").alias("dev"),
                                           F.count(F.lit(1)).alias("total"))
    totals = counts.agg(F.sum("train").alias("train"), F.sum("dev").alias("dev"), F.sum("total").alias("total")) \
        .select(F.lit(None).cast("string").alias("stratum"), *[F.col(c).cast("long") for c in ("train", "dev", "total")])
    return counts.unionByName(totals)


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product texts with text present, one row per ``record_id``."""
    df = read_table(spark, data_dir, "product_texts").select("record_id", "text").filter(F.col("text").isNotNull())
    return spread(df.dropDuplicates(["record_id"]))


def tokenise_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every product text with character offsets and sentence numbers."""
    return token_table(distinct_texts(spark, data_dir), "record_id", "text").select(
        "record_id", "position", "token", "start", "end", "sentence")


def pattern_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared phrases to tag: labels upper-cased, repeated pairs once."""
    return read_table(spark, data_dir, "phrase_patterns").select(
        F.upper("label").alias("label"), F.col("pattern").alias("phrase")).distinct()


def pattern_preannotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag product texts with spans matching the shared labelled phrases."""
    tagged = tag_phrases(distinct_texts(spark, data_dir), "text", pattern_table(spark, data_dir))
    return tagged.select("record_id", "text", F.explode("spans").alias("s")).select(
        "record_id", "s.start", "s.end", "s.label",
        F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("matched"))
