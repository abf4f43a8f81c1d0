"""Phrase mining against a plain Python version; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from corpusmill.llm import collocations

SCHEMA = "doc_id long, text string, lang string, key long, n long, phrase string"


def expected(rows, min_count: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "of", "x\x00y", "é", "É", "ß", "Ω1", "(new)", "york-city", "a", "b", "😀", "\x85z"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "!\n", "\r\n", "\x0b", " ; "]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    out = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None, "und", ""])) for _ in range(300)]
    out += [("new york city hall opens", "en")] * 40 + [("a a a a a a", "de")] * 9 + [("one", "fr"), (None, "fr"), ("", None)]
    return [*out, (text(40_000), "en"), ("same pair " * 30_000, "es"), ("...", "it")]


@pytest.mark.parametrize("top", [25, 100_000])
def test_phrases_match_plain_counts(spark, rows, top):
    docs = spark.createDataFrame([(i, t, lang, 1, 2, "other") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations.mine_phrases(docs, min_count=30, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 30, top))


def test_blocks_do_not_change_counts(spark, rows, monkeypatch):
    """Small blocks make tasks report a phrase several times."""
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 64)
    monkeypatch.setattr(collocations, "SLICE_WORDS", 7)
    docs = spark.createDataFrame([(i, t, lang, 1, 2, "other") for i, (t, lang) in enumerate(rows[:330])], SCHEMA)
    assert sorted(map(tuple, collocations.mine_phrases(docs).collect())) == sorted(expected(rows[:330], 30, 2000))


def test_no_texts(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
