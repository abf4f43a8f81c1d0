"""Request jobs: validate scoring requests and answer them in batch.

``answer_requests`` is the one scoring function: the batch job applies it to a
whole request table and the streaming job applies it to each micro-batch, so
both give identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.clean import Translator, identity_translator, sanitize_text, translate_batched
from corpusmill.operators.models import MultilabelModel, learn_phrase_dictionary
from corpusmill.operators.phrases import tag_phrases
from corpusmill.operators.scoring import ENTITY_NAMES, decode_categories, map_entities, validate_requests
from corpusmill.plans.training import fit_multilabel
from corpusmill.session import checkpoint_root, work_dir
from corpusmill.sources.files import write_parquet
from corpusmill.sources.tables import read_table

VALIDATED_COLUMNS = ["request_id", "received_at", "valid", "code", "errors", "account_id", "external_uid",
                     "language", "texts"]
CHECKED_COLUMNS = [*VALIDATED_COLUMNS, "error_details"]
ANSWER_COLUMNS = ["request_id", "position", "original", "translation", "sanitized", "multiclass", "multilabel",
                  "entities", "model_name", "model_version"]


@dataclass
class Scorer:
    """Everything needed to answer requests: a category model, an entity dictionary, a translator."""

    model: MultilabelModel
    dictionary: DataFrame
    translator: Translator = identity_translator
    model_name: str = "category-multilabel"
    model_version: str = "1"
    environment_name: str = "spark"
    environment_version: str = "1"

    def metadata_ok(self) -> bool:
        return all([self.model_name, self.model_version, self.environment_name, self.environment_version])


def request_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every request; write valid requests and rejections (code and errors) apart."""
    out_dir = out_dir or work_dir(spark, "request_validation")
    checked = validate_requests(read_table(spark, data_dir, "score_requests")).select(*VALIDATED_COLUMNS)
    stored = write_parquet(checked, f"{out_dir}/validated")
    stored.filter("valid").write.mode("overwrite").parquet(f"{out_dir}/valid")
    stored.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return stored.select(*VALIDATED_COLUMNS)


def sanitized_texts(valid: DataFrame, translator: Translator, cache_path: str | None = None) -> DataFrame:
    """One row per text of each valid request, translated if it is not English (each distinct text once) and sanitised."""
    texts = valid.select("request_id", "language", F.posexplode("texts").alias("position", "original"))
    texts = texts.withColumn("position", F.col("position").cast("int"))
    english = F.col("language") == "en"
    foreign = translate_batched(texts.filter(~english), "original", "language", translator,
                                out_col="translation", cache_path=cache_path)
    local = texts.filter(english).withColumn("translation", F.col("original")) \
        .withColumn("translation_error", F.lit(None).cast("string"))
    return local.unionByName(foreign).withColumn("sanitized", sanitize_text("translation"))


def answer_requests(valid: DataFrame, scorer: Scorer, cache_path: str | None = None) -> DataFrame:
    """One row per text of each valid request, in request order, with predictions.

    Non-English texts are translated (each distinct text once); texts are
    sanitised; categories are decoded from the model's scores and entities are
    the dictionary's phrase matches in the sanitised text.  Without complete
    metadata a scorer answers nothing.
    """
    if not scorer.metadata_ok():
        valid = valid.limit(0)
    both = tag_phrases(sanitized_texts(valid, scorer.translator, cache_path), "sanitized", scorer.dictionary, "_spans")
    # A text whose translation failed has no sanitised text; its predictions are removed below.
    scored = scorer.model.score(both.withColumn("_scored", F.coalesce("sanitized", F.lit(""))), "_scored")
    scored = scored.withColumn("cats", F.when(F.col("sanitized").isNotNull(), F.col("cats")))
    multiclass, multilabel = decode_categories(F.col("cats"))
    entities = F.when(F.col("sanitized").isNotNull(), map_entities(F.col("_spans"), F.col("sanitized"), ENTITY_NAMES))
    return scored.select("request_id", "position", "language", "original", "translation", "translation_error", "sanitized",
                         multiclass.alias("multiclass"), multilabel.alias("multilabel"), entities.alias("entities"),
                         F.lit(scorer.model_name).alias("model_name"), F.lit(scorer.model_version).alias("model_version"))


def build_responses(checked: DataFrame, answers: DataFrame, scorer: Scorer) -> DataFrame:
    """The response document of every checked request: ``(request_id, status, code, response)``.

    An answered request gets status 200 and its texts in request order.  Any other gets status
    424 and an error document: code 1 with what is wrong with each field, code 0 when the body is
    no JSON object or the scorer's metadata is incomplete.
    """
    as_json = lambda c: F.to_json(c, {"ignoreNullFields": "false"})
    item = F.struct(
        F.struct("original", "sanitized", F.when(F.col("language") != "en", F.col("translation")).alias("translation")).alias("text"),
        F.struct("multiclass", "multilabel").alias("categories"), "entities")
    by_position = F.array_sort(F.collect_list(F.struct("position", as_json(item).alias("item"))))
    texts = answers.groupBy("request_id").agg(F.array_join(F.transform(by_position, lambda x: x["item"]), ",").alias("_texts"))

    named = lambda name, version: F.struct(F.lit(name).alias("name"), F.lit(version).alias("version"))
    about = as_json(F.struct(named(scorer.model_name, scorer.model_version).alias("model"),
                             named(scorer.environment_name, scorer.environment_version).alias("environment")))
    success = F.concat(F.lit('{"texts":['), "_texts", F.lit("],"), F.substr(about, F.lit(2)))
    message = (F.when(F.col("code") == 1, F.col("error_details"))
               .when(F.col("code") == 0, F.lit('"The body is not a JSON object"'))
               .otherwise(F.lit('"Model and environment need a name and a version"')))
    code = F.when(F.col("_texts").isNull(), F.coalesce("code", F.lit(0)))
    error = F.concat(F.lit('{"errorType":"Error","code":'), code, F.lit(',"message":'), message, F.lit("}"))
    return checked.select("request_id", "code", "error_details").join(texts, "request_id", "left").select(
        "request_id", F.when(code.isNull(), 200).otherwise(424).alias("status"), code.cast("int").alias("code"),
        F.when(code.isNull(), success).otherwise(error).alias("response"))


def default_scorer(spark: SparkSession, data_dir: str, out_dir: str, translator: Translator = identity_translator) -> Scorer:
    """Train the category model and the entity dictionary from the tables, store both, load them back."""
    _, model = fit_multilabel(spark, data_dir, f"{out_dir}/categories")
    dictionary = write_parquet(learn_phrase_dictionary(read_table(spark, data_dir, "text_annotations")),
                               f"{out_dir}/dictionary")
    return Scorer(model=model, dictionary=dictionary, translator=translator,
                  model_name=model.name, model_version=model.version)


def score_request_table(spark: SparkSession, data_dir: str, scorer: Scorer | None, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Answer the whole request table and store validation, answers and response documents."""
    scorer = scorer or default_scorer(spark, data_dir, f"{out_dir}/models")
    # Re-sent copies share the request id and are identical, so each request is answered once.
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    checked = write_parquet(validate_requests(requests).select(*CHECKED_COLUMNS), f"{out_dir}/validated")
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    answers = write_parquet(answer_requests(checked.filter("valid"), scorer, f"{out_dir}/translations"), f"{out_dir}/answers")
    return answers, write_parquet(build_responses(checked, answers, scorer), f"{out_dir}/responses")


def batch_scoring(spark: SparkSession, data_dir: str, scorer: Scorer | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Answer the whole request table: one row per text of each valid request."""
    answers, _ = score_request_table(spark, data_dir, scorer, out_dir or work_dir(spark, "batch_scoring"))
    return answers.select(*ANSWER_COLUMNS)


def response_documents(spark: SparkSession, data_dir: str, scorer: Scorer | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The response document of every request, success or error, as the scoring service returns it."""
    _, responses = score_request_table(spark, data_dir, scorer, out_dir or work_dir(spark, "response_documents"))
    return responses.select("request_id", "status", "code", "response")
