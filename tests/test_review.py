"""Jobs that point people at labels and requests to check; the requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
from collections import Counter, defaultdict

from corpusmill.plans import review
from corpusmill.plans.corpora import category_rows
from corpusmill.sources.tables import SCHEMAS


def test_label_errors_follow_their_rule(spark, sf001):
    found = review.label_error_search(spark, sf001).collect()
    rows = category_rows(spark, sf001).collect()
    assert Counter((r.pvid, r.text, tuple(r.labels)) for r in found) == Counter((r.pvid, r.text, tuple(r.labels)) for r in rows)
    folds = defaultdict(set)
    for r in found:
        folds[r.text].add(r.fold)
    assert all(len(f) == 1 for f in folds.values()) and {r.fold for r in found} == set(range(5))
    vocabulary = {lab for r in rows for lab in r.labels}
    scores = defaultdict(list)
    for r in found:
        assert set(r.cats) == vocabulary and all(0 <= v <= 1 for v in r.cats.values())
        for lab in set(r.labels):
            scores[lab].append(r.cats[lab])
    bars = {lab: math.fsum(v) / len(v) for lab, v in scores.items()}
    for r in found:
        near = [lab for lab, v in r.cats.items() if v >= bars[lab] - 1e-9]
        assert r.suggested == (min(near, key=lambda lab: (-r.cats[lab], lab)) if near else None)
        assert r.suspect == (r.suggested is not None and r.suggested not in r.labels)
    assert sum(max(r.cats, key=r.cats.get) in r.labels for r in found) >= len(found) / 2


def test_request_drift_counts(spark):
    def body(language: str, *texts: str) -> str:
        return json.dumps({"accountId": "a", "externalUid": "p", "translatorLanguageCode": language, "texts": texts})

    folder = tempfile.mkdtemp(prefix="drift-")
    sent = [(1, dt.datetime(2024, 1, 31, 23), body("en", "Milk new x 5 MILK", "milk")), (2, dt.datetime(2024, 2, 1), body("en", "12 % .")),
            (3, dt.datetime(2024, 1, 5), body("nl", "Größe fails", "broken")), (4, dt.datetime(2024, 1, 6), "{}")]
    spark.createDataFrame([*sent, sent[0]], SCHEMAS["score_requests"]).write.parquet(f"{folder}/score_requests.parquet")
    spark.createDataFrame([("p", "Fresh milk, größe", "['dairy']"), ("p", "new", "[]"), ("p", None, "['dairy']")],
                          SCHEMAS["labelled_texts"]).write.parquet(f"{folder}/labelled_texts.parquet")
    translator = lambda texts, language: [None if t == "broken" else t for t in texts]
    found = sorted(map(tuple, review.request_drift(spark, folder, translator).collect()))
    assert found == [(dt.date(2024, 1, 1), "en", 1, 2, 4, 1, 0.25), (dt.date(2024, 1, 1), "nl", 1, 2, 2, 1, 0.5),
                     (dt.date(2024, 2, 1), "en", 1, 1, 0, 0, None)]
