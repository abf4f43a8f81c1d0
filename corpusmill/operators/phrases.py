"""Finds the phrases of a shared dictionary in texts, in one pass over each text.

The phrases form a trie over their tokens whose failure links lead on from a partial match, so the
time for a text does not depend on the number of phrases.  The trie goes to the tasks; texts stay in
their rows and nothing is shuffled.  A dictionary of more than ``PART_PHRASES`` phrases is taken in
parts, one after the other, which bounds what a task has to hold.

A phrase matches consecutive tokens that equal its own ignoring case, whatever white space is between
them.  Overlaps resolve greedily: the longer span wins, then the earlier start, then the smaller
label; a span that loses blocks nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from corpusmill.operators.corpus import TOKEN_RE
from corpusmill.session import checkpoint_root

PART_PHRASES = 200_000
SPANS = "array<struct<start:int,end:int,label:string>>"

# Stands around every token; a token never holds white space.
EDGE = "\n"


def phrase_trie(entries: Iterable[tuple[str, str]]) -> ahocorasick.Automaton:
    """A trie of ``(label, phrase)`` entries; each phrase leads to its number of tokens and its labels."""
    trie = ahocorasick.Automaton()
    for label, phrase in entries:
        tokens = TOKEN_RE.findall(phrase)
        if tokens:
            key = EDGE + "".join(t.lower() + EDGE for t in tokens)
            if key not in trie:
                trie.add_word(key, (len(tokens), set()))
            trie.get(key)[1].add(label)
    trie.make_automaton()
    return trie


def phrase_matches(trie: ahocorasick.Automaton, text: str) -> list[tuple[int, int, str]]:
    """``(start, end, label)`` of every match, overlapping ones included."""
    if not len(trie):
        return []
    tokens = list(TOKEN_RE.finditer(text))
    lowered = [t.group().lower() + EDGE for t in tokens]
    edges = list(accumulate(map(len, lowered)))
    found = []
    for at, (length, labels) in trie.iter(EDGE + "".join(lowered)):
        last = bisect_left(edges, at)
        found += [(tokens[last - length + 1].start(), tokens[last].end(), label) for label in labels]
    return found


def settle_overlaps(spans: Iterable[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that win their overlaps, by start."""
    chosen: list[tuple[int, int, str]] = []
    for span in sorted(set(spans), key=lambda s: (s[0] - s[1], s[0], s[2])):
        at = bisect_left(chosen, (span[1],))
        if at == 0 or chosen[at - 1][1] <= span[0]:
            insort(chosen, span)
    return chosen


def _matcher(part: Broadcast, final: bool) -> Column:
    @pandas_udf(SPANS)
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        trie = phrase_trie(part.value)
        for texts, before in batches:
            out = []
            for text, spans in zip(texts, before):
                if text is None:
                    out.append(None)
                    continue
                spans = [(s["start"], s["end"], s["label"]) for s in spans] + phrase_matches(trie, text)
                out.append([dict(zip(("start", "end", "label"), s)) for s in (settle_overlaps(spans) if final else spans)])
            yield pd.Series(out, dtype=object)

    # Evaluated once where it is written (see ``corpusmill.functions.unicode``).
    return match.asNondeterministic()


def tag_phrases(docs: DataFrame, text_col: str, phrases: DataFrame, out_col: str = "spans") -> DataFrame:
    """Adds the spans of ``phrases(label, phrase)`` in each text, by start; a null text has null spans."""
    spark = docs.sparkSession
    phrases = phrases.select("label", "phrase").filter(F.col("label").isNotNull() & F.col("phrase").isNotNull()).distinct()
    parts = max(1, -(-phrases.count() // PART_PHRASES))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    docs = docs.withColumn(out_col, F.array().cast(SPANS))
    for i in range(parts):
        entries = spark.sparkContext.broadcast([tuple(r) for r in phrases.filter(part == i).collect()])
        docs = docs.withColumn(out_col, _matcher(entries, i == parts - 1)(F.col(text_col), F.col(out_col)))
        if i < parts - 1:
            # Stored, so that no task holds two parts.
            checkpoint_root(spark)
            docs = docs.checkpoint()
    return docs


def entities_with_positions(spans: Column, text: Column, targets: list[str]) -> Column:
    """Maps each of ``targets``, lower-case labels, to its spans with their text; positions count from 1, end included."""
    def of(target: str) -> Column:
        own = F.filter(spans, lambda s: F.lower(s["label"]) == target)
        return F.transform(own, lambda s: F.struct(
            F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("text"),
            (s["start"] + 1).alias("start_char"), s["end"].alias("end_char")))

    return F.create_map(*(c for t in targets for c in (F.lit(t), of(t))))
