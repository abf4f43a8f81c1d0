"""Dictionary phrases in texts, against a plain search; texts and phrases are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import phrases
from corpusmill.operators.corpus import match_own_phrases, token_offsets, lowered_tokens

WORDS = ["Sea", "salt", "İzmir", "figs", "ß", "ΣΑΣ", "e", "vitamin-C", "(nuts)", "_x1", "😀", "é"]


def plain_search(text: str, entries: list[tuple[str, str]]) -> list[tuple[int, int, str]]:
    """Every phrase at every token, then greedy choice."""
    tokens = [(m.start(), m.end(), m.group().lower()) for m in re.finditer(r"\w+|[^\w\s]", text)]
    found = set()
    for label, phrase in entries:
        want = [t.lower() for t in re.findall(r"\w+|[^\w\s]", phrase)]
        for i in range(len(tokens) - len(want) + 1 if want else 0):
            if [t[2] for t in tokens[i:i + len(want)]] == want:
                found.add((tokens[i][0], tokens[i + len(want) - 1][1], label))
    chosen = []
    for s in sorted(found, key=lambda s: (s[0] - s[1], s[0], s[2])):
        if all(s[1] <= c[0] or c[1] <= s[0] for c in chosen):
            chosen.append(s)
    return sorted(chosen)


@pytest.mark.parametrize("part", [200_000, 7])
def test_matches_plain_search(spark, monkeypatch, part):
    monkeypatch.setattr(phrases, "PART_PHRASES", part)
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\t", ",", "\n"]) for _ in range(n))
    texts = [text(rng.randint(0, 30)) for _ in range(80)] + ["", None, "İZMİR FIGS", text(5000)]
    entries = [(rng.choice("ABC"), " ".join(rng.choices(WORDS, k=rng.randint(1, 3)))) for _ in range(40)] + [
        ("A", ""), ("D", "sea salt"), ("D", "SEA  salt"), ("E", "Sea salt")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    table = spark.createDataFrame([*entries, (None, "figs"), ("A", None)], "label string, phrase string")
    found = {r.id: r.spans for r in phrases.tag_phrases(docs, "text", table).collect()}
    for i, t in enumerate(texts):
        assert found[i] is None if t is None else [tuple(s) for s in found[i]] == plain_search(t, entries)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, "sea salt")], "id int, text string")
    assert phrases.tag_phrases(docs, "text", spark.createDataFrame([], "label string, phrase string")).first().spans == []


def test_own_phrases_with_letters_that_grow_in_lower_case(spark):
    rows = spark.createDataFrame([("fresh İzmir figs",)], "text string").withColumn("o", token_offsets("text"))
    rows = rows.withColumn("low", lowered_tokens(F.col("o")))
    own = F.array(F.struct(F.lit("A").alias("label"), F.lit("İzmir FIGS").alias("phrase")))
    assert [tuple(s) for s in rows.select(match_own_phrases(F.col("o"), F.col("low"), own).alias("s")).first().s] == [(6, 16, "A")]


def test_positions_count_from_one(spark):
    table = spark.createDataFrame([("INGREDIENT", "salt"), ("OTHER", "sea salt")], "label string, phrase string")
    docs = phrases.tag_phrases(spark.createDataFrame([("Salt and sea salt",), ("none",)], "text string"), "text", table)
    found = docs.select(phrases.entities_with_positions(F.col("spans"), F.col("text"), ["ingredient", "allergen"]).alias("e"))
    assert [{k: [tuple(x) for x in v] for k, v in r.e.items()} for r in found.collect()] == [
        {"ingredient": [("Salt", 1, 4)], "allergen": []}, {"ingredient": [], "allergen": []}]
