"""Response documents and the scoring stream, on requests made up for the tests."""

from __future__ import annotations

import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from corpusmill.operators.scoring import validate_requests
from corpusmill.plans.serving import Scorer, answer_requests, build_responses
from corpusmill.streaming import jobs

SCHEMA = "request_id long, received_at timestamp, body string"


class LengthModel:
    """Scores texts by their length, in place of a trained model."""

    def score(self, df, text_col):
        return df.withColumn("cats", F.create_map(F.lit("LONG"), F.when(F.length(text_col) > 8, 0.9).otherwise(0.2), F.lit("ANY"), F.lit(0.6)))


def scorer(spark, **changes) -> Scorer:
    dictionary = spark.createDataFrame([("INGREDIENT", "sea salt"), ("ALLERGEN", "nuts")], "label string, phrase string")
    upper = lambda texts, language: [None if t == "fails" else t.upper() for t in texts]
    return Scorer(**({"model": LengthModel(), "dictionary": dictionary, "translator": upper, "model_name": "m", "model_version": "2",
                      "environment_name": "e", "environment_version": "3"} | changes))


def body(**changes) -> str:
    fields = {"accountId": "a", "externalUid": "PV1", "translatorLanguageCode": "en", "texts": ["Sea  salt, nuts 1,5 g", "é"]}
    return json.dumps({k: v for k, v in (fields | changes).items() if v != "left out"})


def documents(spark, bodies: list[str | None], **changes) -> dict[int, tuple]:
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], SCHEMA)
    checked, s = validate_requests(rows).cache(), scorer(spark, **changes)
    found = build_responses(checked, answer_requests(checked.filter("valid"), s), s).collect()
    assert len(found) == len(bodies)
    return {r.request_id: (r.status, r.code, json.loads(r.response), r.response) for r in found}


def test_successful_responses(spark):
    found = documents(spark, [body(), body(translatorLanguageCode="nl", texts=["zout", "fails"])])
    about = {"model": {"name": "m", "version": "2"}, "environment": {"name": "e", "version": "3"}}
    first = {"text": {"original": "Sea  salt, nuts 1,5 g", "sanitized": "Sea salt, nuts 1.5 g", "translation": None},
             "categories": {"multiclass": "long", "multilabel": ["long", "any"]},
             "entities": {"ingredients": ["Sea salt"], "allergens": ["nuts"]}}
    second = {"text": {"original": "é", "sanitized": "é", "translation": None},
              "categories": {"multiclass": "any", "multilabel": ["any"]}, "entities": {"ingredients": [], "allergens": []}}
    assert found[0][:3] == (200, None, {"texts": [first, second], **about})
    assert "é" in found[0][3]
    texts = found[1][2]["texts"]
    assert texts[0]["text"] == {"original": "zout", "sanitized": "ZOUT", "translation": "ZOUT"}
    assert texts[1] == {"text": {"original": "fails", "sanitized": None, "translation": None},
                        "categories": {"multiclass": None, "multilabel": None}, "entities": None}


@pytest.mark.parametrize("sent, errors", [
    ({"accountId": 7}, [("string_type", "accountId", 7)]),
    ({"accountId": None, "externalUid": ""}, [("string_type", "accountId", None), ("string_too_short", "externalUid", "")]),
    ({"texts": "left out", "translatorLanguageCode": "EN"}, [("missing", "texts", None), ("literal_error", "translatorLanguageCode", "EN")]),
    ({"texts": "one text"}, [("list_type", "texts", "one text")]),
    ({"texts": []}, [("too_short", "texts", [])]),
    ({"texts": ["ok", {"a": [1.5, "ü"]}]}, [("string_type", "texts", ["ok", {"a": [1.5, "ü"]}])]),
])
def test_field_errors_carry_the_sent_value(spark, sent, errors):
    status, code, response, _ = documents(spark, [body(**sent)])[0]
    assert (status, code, response["errorType"], response["code"]) == (424, 1, "Error", 1)
    assert [(e["type"], *e["loc"], e["input"]) for e in response["message"]] == errors
    assert all(e["msg"] for e in response["message"])


def test_bodies_that_are_no_objects_and_missing_metadata(spark):
    found = documents(spark, [None, "", "[1]", body()[:-4], "{}", body()], environment_version="")
    assert [found[i][:2] for i in range(6)] == [(424, 0)] * 4 + [(424, 1), (424, 0)]
    assert all(r[2]["errorType"] == "Error" and r[2]["message"] for r in found.values())
    assert len(found[4][2]["message"]) == 4


def test_stream_answers_once_and_forgets_old_requests(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    day = "2024-01-0{} 00:00:00"

    def deliver(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, "request_id long, received_at string, body string").withColumn(
            "received_at", F.col("received_at").cast("timestamp")).coalesce(1).write.parquet(f"{base}/in/{name}")

    def run(keep_days: float) -> list[int]:
        out = jobs.score_stream(spark, f"{base}/in/*", SCHEMA, f"{base}/out", f"{base}/checkpoint", scorer(spark), keep_days=keep_days)
        return sorted(r.request_id for r in out.filter("position = 0").collect())

    deliver("a", [(1, day.format(5), body()), (1, day.format(5), body()), (2, day.format(5), "{}")])
    assert run(1) == [1]
    # A copy, a late request and a new one, after a restart.
    deliver("b", [(1, day.format(5), body()), (3, day.format(1), body()), (4, day.format(6), body())])
    assert run(1) == [1, 3, 4]
    documents = spark.read.parquet(f"{base}/out/responses").collect()
    assert sorted((r.request_id, r.status) for r in documents) == [(1, 200), (2, 424), (3, 200), (4, 200)]
    assert spark.read.format("statestore").option("stateVarName", "seen").load(f"{base}/checkpoint").count() == 4


def test_request_ids_expire(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    for name in ("a", "b"):
        spark.createDataFrame([(1, None, body())], SCHEMA).coalesce(1).write.parquet(f"{base}/in/{name}")
        out = jobs.score_stream(spark, f"{base}/in/*", SCHEMA, f"{base}/out", f"{base}/checkpoint", scorer(spark), keep_days=1e-5)
        time.sleep(1)
    assert out.filter("position = 0").count() == 2
