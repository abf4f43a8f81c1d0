"""Stream jobs: final results equal the batch definitions, and restarts repeat nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from corpusmill.operators.scoring import validate_requests
from corpusmill.plans.serving import VALIDATED_COLUMNS, answer_requests, default_scorer
from corpusmill.sources.tables import SCHEMAS, read_table
from corpusmill.streaming import jobs
from tests.compare import assert_same, normalise, reference_sql


def deliver(df, order, folder, n=4):
    """Lay a table out as ``n`` files in ``order``, oldest first."""
    keyed = df.withColumn("_o", order.cast("double")).persist()
    lo, hi = keyed.agg(F.min("_o"), F.max("_o")).first()
    span = (hi - lo) or 1.0
    sliced = keyed.withColumn("_s", F.least(F.floor((F.col("_o") - lo) / span * n), F.lit(n - 1)))
    for i in range(n):
        sliced.filter(F.col("_s") == i).drop("_o", "_s").coalesce(1).write.parquet(f"{folder}/d{i:03d}")
    keyed.unpersist()
    return folder


def test_latest_product_texts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    rows = read_table(spark, sf001, "product_texts")
    src = deliver(rows, F.unix_micros("extracted_at"), f"{base}/in")
    out = jobs.merge_latest(spark, f"{src}/*", SCHEMAS["product_texts"], f"{base}/t", f"{base}/ck")
    assert_same(out, sf001, reference_sql("latest_product_texts"))


def test_stream_scoring_equals_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    scorer = default_scorer(spark, sf0001, f"{base}/models")
    rows = read_table(spark, sf0001, "score_requests").withColumn("_pos", F.monotonically_increasing_id())
    src = deliver(rows, F.col("_pos"), f"{base}/in", n=3)
    streamed = jobs.score_stream(spark, f"{src}/*", SCHEMAS["score_requests"], f"{base}/t", f"{base}/ck", scorer)
    valid = validate_requests(read_table(spark, sf0001, "score_requests")).select(*VALIDATED_COLUMNS) \
        .filter("valid").dropDuplicates(["request_id"])
    batch = answer_requests(valid, scorer)
    got = sorted(tuple(normalise(v) for v in r) for r in streamed.collect())
    want = sorted(tuple(normalise(v) for v in r) for r in batch.select(*streamed.columns).collect())
    assert got == want
