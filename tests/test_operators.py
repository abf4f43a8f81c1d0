"""Operators on small hand-built inputs with known answers, and laws on the test tables."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusmill.functions.labels import parse_label_list
from corpusmill.functions.text import coerce_code, normalise_decimals
from corpusmill.operators.corpus import _offsets_batch as tokens_of_batch
from corpusmill.operators.corpus import (
    lowered_tokens,
    match_own_phrases,
    offsets_of,
    resolve_overlaps,
    token_offsets,
)
from corpusmill.operators.evaluate import overlap_percentage, release_decision, similarity_ratio
from corpusmill.operators.scoring import decode_categories, validate_requests
from corpusmill.operators.split import iterative_allocation, iterative_split, largest_remainder_quotas, stratified_split
from corpusmill.plans import corpora, labelling
from corpusmill.session import spread_rows


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_decimal_commas(spark):
    df = one_col(spark, ["18,1", "1,2,3", "1,000,000", "a, b"])
    assert [r[0] for r in df.select(normalise_decimals("v")).collect()] == ["18.1", "1.2,3", "1.000,000", "a, b"]


def test_product_codes(spark):
    df = one_col(spark, ["123", "12345678901234", None, "1234567890123"])
    got = [r[0] for r in df.select(coerce_code("v")).collect()]
    assert got == ["0000000000123", "2345678901234", None, "1234567890123"]


def test_label_parsing(spark):
    df = one_col(spark, ["['dairy']", "['SNACK', 'Dairy']", '["BEVERAGE"]', "[]", "['None']", "dairy", None, "['a'"])
    got = [r[0] for r in df.select(parse_label_list("v")).collect()]
    assert got == [["DAIRY"], ["SNACK", "DAIRY"], ["BEVERAGE"], [], [], [], [], []]


def test_tokens_slice_back_and_cover_text(spark, sf001):
    df = spark.read.parquet(f"{sf001}/product_texts.parquet").filter("text is not null").select("record_id", "text")
    for row in df.select("text", token_offsets("text").alias("t")).limit(500).collect():
        toks = row.t
        assert "".join(t.token for t in toks) == re.sub(r"\s", "", row.text)
        assert all(row.text[t.start:t.end] == t.token for t in toks)


def test_sentences_start_after_terminators():
    toks = offsets_of("Hi there. Next! Last?")
    assert [(t["token"], t["sentence"]) for t in toks] == [
        ("Hi", 0), ("there", 0), (".", 0), ("Next", 1), ("!", 1), ("Last", 2), ("?", 2)]


def test_own_phrase_matching_longest_then_earliest(spark):
    df = spark.createDataFrame([("Sea salt and SALT",)], "text string")
    phrases = F.array(F.struct(F.lit("INGREDIENT").alias("label"), F.lit("sea salt").alias("phrase")),
                      F.struct(F.lit("INGREDIENT").alias("label"), F.lit("salt").alias("phrase")))
    staged = df.withColumn("o", token_offsets("text")).withColumn("lo", lowered_tokens(F.col("o")))
    spans = staged.select(match_own_phrases(F.col("o"), F.col("lo"), phrases).alias("s")).first().s
    assert [(s.start, s.end) for s in spans] == [(0, 8), (13, 17)]


def test_losing_span_blocks_nothing(spark):
    # [0,5) beats [3,7) by length; [3,7) loses, so [6,8) survives.
    spans = [(0, 5, "A"), (3, 7, "B"), (6, 8, "C")]
    df = spark.createDataFrame([(spans,)], "s array<struct<start:int,end:int,label:string>>")
    got = df.select(resolve_overlaps(F.col("s")).alias("r")).first().r
    assert [(s.start, s.end) for s in got] == [(0, 5), (6, 8)]


def brute_force_phrase_spans(text, phrases):
    toks = offsets_of(text)
    low = [t["token"].lower() for t in toks]
    cands = set()
    for label, phrase in phrases:
        pt = [t["token"].lower() for t in offsets_of(phrase)]
        for i in range(len(toks) - len(pt) + 1):
            if pt and low[i:i + len(pt)] == pt:
                cands.add((toks[i]["start"], toks[i + len(pt) - 1]["end"], label))
    chosen = []
    for s, e, lab in sorted(cands, key=lambda c: (c[0] - c[1], c[0], c[2])):
        if not any(a < e and s < b for a, b, _ in chosen):
            chosen.append((s, e, lab))
    return sorted(chosen)


def test_pattern_preannotate_matches_brute_force(spark, sf0001):
    got = Counter((r.record_id, r.start, r.end, r.label) for r in corpora.pattern_preannotate(spark, sf0001).collect())
    patterns = {(r.label.upper(), r.pattern) for r in spark.read.parquet(f"{sf0001}/phrase_patterns.parquet").collect()}
    texts = {r.record_id: r.text for r in corpora.distinct_texts(spark, sf0001).collect()}
    want = Counter((rid, s, e, lab) for rid, t in texts.items() for s, e, lab in brute_force_phrase_spans(t, patterns))
    assert got == want


def plain_quotas(sizes: dict) -> dict:
    """Three in ten of every stratum, what is left over by the largest remainder."""
    quotas = {k: 3 * s // 10 for k, s in sizes.items()}
    left = -(-3 * sum(sizes.values()) // 10) - sum(quotas.values())
    for k in sorted(sizes, key=lambda k: (-(3 * sizes[k] % 10), -sizes[k], k is None, k))[:left]:
        quotas[k] += 1
    return quotas


@pytest.mark.parametrize("sizes", [
    {"a": 5, "b": 3, "c": 2}, {"x": 1}, {None: 1, "a": 1, "b": 1, "": 1}, {f"k{i:04}": i % 9 + 1 for i in range(3000)}, {}])
def test_largest_remainder_quotas(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "key string, size long")
    assert {r[0]: r[1] for r in largest_remainder_quotas(table, "key", 0.3).collect()} == plain_quotas(sizes)


def test_stratified_split_sizes_and_partition_independence(spark, sf001):
    rows = corpora.category_rows(spark, sf001).withColumn("stratum", F.col("labels")[0])
    a = stratified_split(rows, "stratum")
    b = stratified_split(rows.repartition(7), "stratum")
    key = ["pvid", "text", "split"]
    assert Counter(tuple(r) for r in a.select(*key).collect()) == Counter(tuple(r) for r in b.select(*key).collect())
    sizes = {r[0]: r[1] for r in rows.groupBy("stratum").count().collect()}
    dev = {r[0]: r[1] for r in a.filter("split = 'dev'").groupBy("stratum").count().collect()}
    assert all(dev.get(k, 0) == v for k, v in plain_quotas(sizes).items())
    assert a.count() == rows.count()


def test_iterative_split_example(spark):
    sets = spark.createDataFrame([(["A", "B"], 2), (["A"], 2), (["B"], 2), ([], 2)], "labels array<string>, n long")
    for seed in (0, 1, 2):
        found = iterative_allocation(sets, {"train": 0.5, "dev": 0.5}, [seed, 7]).collect()
        for i in range(2):
            assert sum(r.share[i] for r in found) == 4
            assert {lab: sum(r.share[i] for r in found if lab in r.labels) for lab in "AB"} == {"A": 2, "B": 2}


def test_iterative_split_of_many_label_sets(spark):
    """20,000 different label sets, most of them held by one row."""
    rng = random.Random(8)
    labels = [f"L{i:02}" for i in range(24)]
    sets = {tuple(sorted(set(rng.choices(labels, weights=range(1, 25), k=rng.randint(1, 7))))) for _ in range(60_000)}
    sets = sorted(sets)[:20_000]
    assert len(sets) == 20_000
    rows = [(f"p{i}", list(s)) for i, s in enumerate(sets)] + [(f"q{i}", []) for i in range(500)] + [(f"r{i}", ["L01"]) for i in range(900)]
    out = iterative_split(spark.createDataFrame(rows, "pvid string, labels array<string>")).collect()
    assert Counter(r.pvid for r in out) == Counter(p for p, _ in rows)
    dev = [r for r in out if r.split == "dev"]
    assert abs(len(dev) - 0.3 * len(rows)) <= 2
    held, found = (Counter(lab for r in part for lab in r.labels) for part in (out, dev))
    assert all(abs(found[lab] - 0.3 * c) <= 1 + 0.05 * c for lab, c in held.items())


def test_iterative_split_laws(spark, sf001):
    out = corpora.multilabel_corpus_build(spark, sf001).collect()
    n = len(out)
    dev = [r for r in out if r.split == "dev"]
    assert abs(len(dev) - 0.3 * n) <= 2
    labels = Counter(lab for r in out for lab in set(r.labels))
    dev_labels = Counter(lab for r in dev for lab in set(r.labels))
    for lab, c in labels.items():
        assert abs(dev_labels[lab] - 0.3 * c) <= 1 + 0.05 * c


def brute_force_election(rows, threshold=0.8):
    toks = {rid: set(t.split(" ")) for rid, _, t in rows}
    market = {rid: m for rid, m, _ in rows}
    lists = {}
    for r in toks:
        lists[r] = tuple(sorted(o for o in toks if market[o] == market[r]
                                and len(toks[r] & toks[o]) >= threshold * len(toks[r] | toks[o])))
    distinct = set(lists.values())
    freq = Counter(i for lst in distinct for i in lst)
    return {min(lst, key=lambda i: (-freq[i], i)) for lst in distinct}


def test_decode_example(spark):
    df = spark.createDataFrame([({"A": 0.504, "B": 0.505},)], "cats map<string,double>")
    multiclass, multilabel = decode_categories(F.col("cats"))
    row = df.select(multiclass.alias("c"), multilabel.alias("l")).first()
    assert (row.c, row.l) == ("b", ["b"])


def test_release_gate_examples(spark):
    df = spark.createDataFrame([(0.8, None), (0.81, None), (0.0, 0.9), (None, None)], "c double, e double")
    got = [r[0] for r in df.select(release_decision(F.col("c"), F.col("e"), F.lit(True))).collect()]
    assert got == [False, True, False, False]


def test_request_validation_examples(spark):
    # Made-up request bodies.
    bodies = ["{}", '{"accountId": "a", "externalUid": "b", "translatorLanguageCode": "en", "texts": ["x"]}',
              '{"accountId": "a", "externalUid": "b", "translatorLanguageCode": "en", "texts": [""]}', '{"broken"']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = [(r.code, len(r.errors)) for r in validate_requests(df).orderBy("request_id").collect()]
    assert got == [(1, 4), (None, 0), (1, 1), (0, 0)]


def test_overlap_and_similarity(spark):
    df = spark.createDataFrame([(["a", "a", "b"], ["a", "b"]), (["x"] * 8, ["x"]), (["a"], [])],
                               "gt array<string>, found array<string>")
    got = [r[0] for r in df.select(overlap_percentage(F.col("gt"), F.col("found"))).collect()]
    assert got == [67.0, 12.0, 0.0]
    assert similarity_ratio("abcd", "bcde") == 75.0


def test_lowercase_share(spark, sf001):
    rows = labelling.lowercase_augment(spark, sf001).collect()
    share = sum(r.augmented for r in rows) / len(rows)
    assert abs(share - 0.3) <= 0.1
    assert all(r.text_out == (r.text.lower() if r.augmented else r.text) for r in rows)


def test_a_large_row_group_is_spread(spark, tmp_path):
    """Its file is scanned in many partitions, but all rows are in one of them."""
    spark.range(0, 600_000, 1, 1).write.parquet(f"{tmp_path}/table")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = spread_rows(spark.read.parquet(f"{tmp_path}/table"))
        assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_token_offsets_hold_few_texts_as_python_objects():
    texts = pa.array(["one two, three. four five six seven eight nine ten"] * 5_000 + [None])
    tracemalloc.start()
    found = tokens_of_batch.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].as_py() == offsets_of(texts[0].as_py()) and found[5_000].as_py() is None and len(found) == 5_001
    assert peak < 5_000_000
