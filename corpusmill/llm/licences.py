"""Finds licence notices in texts, also misspelt ones.

A text is reduced to its words.  Fixed phrases are looked up as they are.  Names of licences and
the opening sentences of their texts may differ in a few letters: a notice with up to ``e``
edits is split into ``e + 1`` pieces, of which one must occur unchanged, and around each such
seed the ``regex`` library matches the notice with at most ``e`` errors.  Where notices
overlap, the longest counts, less its errors.

Null and empty texts have no words and no notices.  Every row is searched by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents
from corpusmill.session import spread

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label: its notices in plain words, from the short names to the opening sentences.
NOTICES = {
    "mit": ["under the mit license", "mit license", "mit licence", "permission is hereby granted free of charge to any person "
            "obtaining a copy of this software and associated documentation files"],
    "apache-2": ["apache license version 2", "apache license 2 0", "apache 2 0 license", "licensed under the apache license version 2 0"],
    "mpl-2": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0",
              "subject to the terms of the mozilla public license v 2 0"],
    "bsd": ["bsd license", "bsd licence", "2 clause bsd", "3 clause bsd", "bsd 2 clause", "bsd 3 clause",
            "redistribution and use in source and binary forms with or without modification are permitted"],
    "isc": ["isc license", "isc licence", "permission to use copy modify and or distribute this software for any purpose "
            "with or without fee is hereby granted"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc0": ["cc0 1 0", "creative commons zero"],
    "cc-by": ["cc by 4 0", "cc by 3 0", "cc by license", "cc by licence", "under cc by", "creative commons attribution"],
}
for _label, _name, _versions in (("gpl", "gnu general public license", ("2", "3")),
                                 ("lgpl", "gnu lesser general public license", ("2 1", "3")),
                                 ("agpl", "gnu affero general public license", ("3",))):
    NOTICES[_label] = [_name]
    for _v in _versions:
        NOTICES[f"{_label}-{_v.replace(' ', '.')}"] = [
            f"{_name} version {_v}", f"{_name} v{_v}", f"{_label} version {_v}", f"{_label} v{_v}", f"{_label}v{_v}", f"{_label} {_v}",
            f"licensed under the {_name} version {_v}",
            f"{_name} as published by the free software foundation either version {_v} of the license"]
for _short, _long in (("nc", "noncommercial"), ("sa", "sharealike"), ("nd", "noderivatives"),
                      ("nc sa", "noncommercial sharealike"), ("nc nd", "noncommercial noderivatives")):
    NOTICES[f"cc-by-{_short.replace(' ', '-')}"] = [
        f"cc by {_short}", f"licensed under cc by {_short} 4 0", f"creative commons attribution {_long}"]
#: Names and versions that tell licences apart, which must stand in the text unchanged.
EXACT = re.compile(r"\b(?:mit|bsd|isc|cc0?|nc|sa|nd|[al]?gpl(?:v\d)?|v?\d)\b")
#: One edit is allowed for each so many letters of a notice.
LETTERS_PER_EDIT = 15
#: Where notices overlap, an error weighs as much as so many letters.
LETTERS_LOST = 3
#: Bytes that separate words become blanks.
TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@cache
def _searches() -> list[tuple[str, str, int, list[tuple[int, bytes]], regex.Pattern, set[bytes]]]:
    out = []
    for label, notice in ((label, notice) for label, notices in NOTICES.items() for notice in notices):
        edits = len(notice) // LETTERS_PER_EDIT
        cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
        seeds = [(a, notice[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        out.append((label, notice, edits, seeds, regex.compile(rf"(?b)(?:{notice}){{e<={edits}}}".encode()),
                    set(notice.encode().split()) & {w.encode() for w in EXACT.findall(notice)}))
    return out


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _fuzzy(text: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, likeness) of the notices in a text of blank-separated words."""
    found = set()
    for label, notice, edits, seeds, pattern, exact in _searches():
        for offset, seed in seeds:
            for at in _places(text, seed):
                lo = max(0, at - offset - edits)
                if m := pattern.search(text, lo, at - offset + len(notice) + edits):
                    words = text[text.rfind(b" ", 0, m.start() + 1) + 1:text.find(b" ", m.end() - 1)].split()
                    # Short notices without room for errors are whole words.
                    if exact.issubset(words) and (edits or b" ".join(words) == notice.encode()):
                        errors = sum(m.fuzzy_counts)
                        found.add((LETTERS_LOST * errors - len(notice), m.start(), m.end(), label, errors / len(notice)))
    kept: list[tuple[int, int, str, float]] = []
    for _, start, end, label, errors in sorted(found):
        if all(end <= s or e <= start for s, e, *_ in kept):
            kept.append((start, end, label, 1 - errors))
    return sorted(kept)


def find_notices(text: str | None) -> dict:
    """Number of words, places of the fixed phrases, and notices with word offsets (end exclusive) and likeness."""
    words = (text or "").encode().lower().translate(TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "

    def word_at(i: int) -> int:
        return joined.count(b" ", 0, i + 1) - 1

    base = sorted((word_at(at), label) for phrase, label in PHRASES.items()
                  for at in _places(joined, f" {phrase} ".encode()))
    notices = [{"label": label, "start": word_at(joined.rfind(b" ", 0, start + 1)),
                "end": word_at(joined.find(b" ", end - 1)), "likeness": likeness}
               for start, end, label, likeness in _fuzzy(joined)]
    return {"n_words": len(words), "base": [{"label": label, "start": at} for at, label in base], "notices": notices}


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.concat([b[["id"]].reset_index(drop=True), pd.DataFrame(
            map(find_notices, b["text"]), columns=["n_words", "base", "notices"])], axis=1)


def scan_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, n_words, ``base`` (label, start) and ``notices`` (label, start, end, likeness)."""
    id_type = docs.schema[id_col].dataType.simpleString()
    found = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).mapInPandas(
        _search, f"id {id_type}, n_words long, base array<struct<label:string,start:long>>, "
                 "notices array<struct<label:string,start:long,end:long,likeness:double>>")
    return found.withColumnRenamed("id", id_col)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document; ``score`` is the likeness of the best notice, 1 for a fixed phrase."""
    found = scan_notices(documents(spark, data_dir))

    def names(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        names(F.col("base.label")).alias("base_labels"),
        names(F.concat("base.label", "notices.label")).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"), "notices")
