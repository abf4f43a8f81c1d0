"""Structured Streaming jobs over delivered extract rows and incoming scoring requests.

Every job reads a folder of delivered files as a stream and writes each
micro-batch with ``foreachBatch`` into a folder named by its batch id, replacing
whatever a failed attempt of the same batch left there.  Together with the
stream's checkpoint this makes a restart neither lose nor repeat a batch.

Keyed state (seen record ids, emitted texts, per-key aggregates) lives in
Spark's state store, partitioned by key across the executors and saved with
each checkpoint.

* ``merge_latest``          - current row per (pvid, market_id), late rows included.
* ``clean_stream``          - cleaned rows, one per distinct sanitised text.
* ``validate_stream``       - requests validated once per request id.
* ``score_stream``          - requests answered once per request id, which is forgotten after a while.
* ``hourly_request_volume`` - requests and valid requests per hour and language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from corpusmill.functions.text import coerce_code
from corpusmill.operators.clean import normalise_missing, sanitize_text
from corpusmill.operators.scoring import request_language, validate_requests
from corpusmill.plans.serving import (
    ANSWER_COLUMNS,
    CHECKED_COLUMNS,
    VALIDATED_COLUMNS,
    Scorer,
    answer_requests,
    build_responses,
)

BatchWriter = Callable[[DataFrame, int], None]


def _read_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(frame: DataFrame, mode: str, writer: BatchWriter, checkpoint: str) -> None:
    query = (frame.writeStream.outputMode(mode).foreachBatch(writer)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_writer(path: str) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_changes(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last written change of every key in a change log written by batch id."""
    changes = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


PRODUCT_COLUMNS = ["updated_at", "record_id", "gtin", "market", "cat_l1", "text", "extracted_at"]


def merge_latest(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Merge delivered extract rows into a current table keyed by (pvid, market_id).

    A row wins when its ``updated_at`` is later, or equal with a higher
    ``record_id``; re-delivered rows change nothing.  ``versions`` counts the
    distinct record ids delivered for the key.  Returns the current table.
    """
    rows = _read_stream(spark, source, schema, files_per_batch)
    merged = (rows.dropDuplicates(["pvid", "market_id", "record_id"])
              .groupBy("pvid", "market_id")
              .agg(F.max(F.struct(*PRODUCT_COLUMNS)).alias("best"), F.count(F.lit(1)).alias("versions")))
    _run(merged, "update", _batch_writer(f"{target}/changes"), checkpoint)
    current = latest_changes(spark, f"{target}/changes", ["pvid", "market_id"])
    return current.select("pvid", "market_id", "best.record_id", "best.gtin", "best.market", "best.cat_l1",
                          "best.text", "best.updated_at", "best.extracted_at", F.col("versions").cast("long"))


CLEAN_KEEP = ["extracted_at", "record_id", "pvid", "gtin", "market_id", "market", "cat_l1"]


def clean_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                 files_per_batch: int = 1, min_length: int = 3) -> DataFrame:
    """Clean arriving extract rows and keep one row per distinct sanitised text.

    The kept row is the earliest delivered (``extracted_at``, then lowest
    ``record_id``); the emitted texts are the keys of the streaming aggregation's
    state, so a text seen in an earlier batch is never emitted again unless an
    earlier delivery of it arrives.  Returns the cleaned table.
    """
    rows = _read_stream(spark, source, schema, files_per_batch)
    cleaned = normalise_missing(rows, required=["text"]).withColumn("text", sanitize_text("text"))
    cleaned = cleaned.filter(F.length("text") > min_length).withColumn("gtin", coerce_code("gtin"))
    firsts = cleaned.groupBy("text").agg(F.min(F.struct(*CLEAN_KEEP)).alias("first"))
    _run(firsts, "update", _batch_writer(f"{target}/changes"), checkpoint)
    current = latest_changes(spark, f"{target}/changes", ["text"])
    return current.select("text", "first.record_id", "first.pvid", "first.gtin", "first.market_id", "first.market",
                          "first.cat_l1", "first.extracted_at")


def validate_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Validate arriving requests once per request id; write valid and rejected per batch."""
    requests = _read_stream(spark, source, schema, files_per_batch).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).select(*VALIDATED_COLUMNS).persist()
        checked.filter("valid").write.mode("overwrite").parquet(f"{target}/valid/batch_id={batch_id}")
        checked.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{target}/rejected/batch_id={batch_id}")
        checked.unpersist()

    _run(requests, "append", write, checkpoint)
    valid = spark.read.parquet(f"{target}/valid").drop("batch_id")
    rejected = spark.read.parquet(f"{target}/rejected").drop("batch_id")
    return valid.unionByName(rejected).select(*VALIDATED_COLUMNS)


# Only this state store lets values expire.  Without new rows no batch is run just to look at the clock,
# as otherwise a stream that is to end with its input would not.
EXPIRING_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class FirstDelivery(StatefulProcessor):
    """Passes on the first row of each key and forgets the key after ``keep_ms`` without another row."""

    def __init__(self, keep_ms: int):
        self.keep_ms = keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean", ttlDurationMs=self.keep_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        first = None if self.seen.exists() else next(rows).head(1)
        for _ in rows:
            pass
        self.seen.update((True,))
        if first is not None:
            yield first

    def close(self) -> None:
        pass


def score_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str, scorer: Scorer,
                 files_per_batch: int = 1, keep_days: float = 7) -> DataFrame:
    """Answer arriving requests once per request id, each micro-batch exactly as the batch job.

    A copy that is sent again gets no second answer until its id has been unseen for
    ``keep_days``; then the id leaves the state, which so holds recent requests only.
    Late requests are answered.  Writes answers, rejections and response documents by
    batch id and returns the answers.
    """
    requests = _read_stream(spark, source, schema, files_per_batch)
    requests = requests.groupBy("request_id").transformWithStateInPandas(
        FirstDelivery(int(keep_days * 86_400_000)), requests.schema, "Append", "ProcessingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        into = lambda df, kind: df.write.mode("overwrite").parquet(f"{target}/{kind}/batch_id={batch_id}")
        into(validate_requests(batch).select(*CHECKED_COLUMNS), "validated")
        checked = spark.read.parquet(f"{target}/validated/batch_id={batch_id}")
        into(checked.filter(~F.col("valid")), "rejected")
        into(answer_requests(checked.filter("valid"), scorer), "answers")
        answers = spark.read.parquet(f"{target}/answers/batch_id={batch_id}")
        into(build_responses(checked, answers, scorer), "responses")

    before = {name: spark.conf.get(name) for name in EXPIRING_STATE}
    for name, value in EXPIRING_STATE.items():
        spark.conf.set(name, value)
    try:
        _run(requests, "append", write, checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(f"{target}/answers").select(*ANSWER_COLUMNS)


def hourly_request_volume(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Requests and valid requests per hour and language, late rows counted in their own hour."""
    requests = _read_stream(spark, source, schema, files_per_batch).dropDuplicates(["request_id"])
    checked = validate_requests(requests).select(
        F.date_trunc("hour", "received_at").alias("hour"), request_language(F.col("body")).alias("language"), "valid")
    counts = checked.groupBy("hour", "language").agg(F.count(F.lit(1)).alias("requests"),
                                                     F.count_if("valid").alias("valid"))
    _run(counts, "update", _batch_writer(f"{target}/changes"), checkpoint)
    return latest_changes(spark, f"{target}/changes", ["hour", "language"]).select(
        "hour", "language", "requests", "valid")
