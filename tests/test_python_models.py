"""Jobs whose rules need Unicode repair (no SQL engine here has NFKC) or estimates,
checked against small independent Python models over the same tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd

DECIMAL = re.compile(r"(\d+),(\d+)")
WHITE = re.compile(r"[\s\x1c-\x1f]+")
TERM = re.compile(r"\w{2,}")


def test_entity_prf_matches_python_model(spark, sf001):
    from corpusmill.plans.corpora import build_entity_corpus
    from corpusmill.plans.evaluation import entity_prf, run_scores

    gold = [(r.pvid, {(s.start, s.end, s.label) for s in r.ents}) for r in build_entity_corpus(spark, sf001).collect()]
    pred = {r.pvid: {(s.start, s.end, s.label) for s in (r.ents or [])} for r in run_scores(spark, sf001).collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    for pvid, g in gold:
        if pvid not in pred:
            continue
        p = pred[pvid]
        for s in g & p:
            counts[s[2]][0] += 1
        for s in p - g:
            counts[s[2]][1] += 1
        for s in g - p:
            counts[s[2]][2] += 1
    counts["ALL"] = [sum(v[i] for v in list(counts.values())) for i in range(3)]
    got = {r.label: (r.tp, r.fp, r.fn) for r in entity_prf(spark, sf001).collect()}
    assert got == {k: tuple(v) for k, v in counts.items()}


def test_repeated_split_laws(spark, sf001):
    from corpusmill.plans.corpora import repeated_multilabel_split

    rows = repeated_multilabel_split(spark, sf001).collect()
    by_split = defaultdict(list)
    for r in rows:
        by_split[r.split_no].append(r)
    assert sorted(by_split) == list(range(10))
    assignments = set()
    for split_rows in by_split.values():
        n = len(split_rows)
        dev = [r for r in split_rows if r.split == "dev"]
        assert abs(len(dev) - 0.3 * n) <= 2
        labels = Counter(lab for r in split_rows for lab in set(r.labels))
        dev_labels = Counter(lab for r in dev for lab in set(r.labels))
        assert all(abs(dev_labels[lab] - 0.3 * c) <= 1 + 0.05 * c for lab, c in labels.items())
        assignments.add(frozenset((r.pvid, r.text, r.split) for r in dev))
    assert len(assignments) > 1
