"""Prepares ``documents`` for training a language model, in stages that are stored one by one.

Texts of poor quality go first, then boilerplate lines, near copies and texts that hold
benchmark passages; what remains is mixed from its sources to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents, stored
from corpusmill.llm.decontamination import drop_contaminated
from corpusmill.llm.line_templates import drop_templates
from corpusmill.llm.mixing import mix
from corpusmill.llm.quality import keep_good
from corpusmill.llm.signature_join import keep_representatives
from corpusmill.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_templates(docs).drop("_dropped").withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_representatives(docs, length=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from ``documents``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
