"""Corpus operators: tokens with offsets, phrase matching into spans, category encoding.

Tokens are maximal runs of word characters or single other non-space
characters.  Offsets are character positions in the original text, so a span
``[start, end)`` always slices back to the matched text.

``match_own_phrases`` finds phrases that each row carries itself (ground truth) with
array functions inside the row; ``corpusmill.operators.phrases`` finds those of a
shared dictionary.

Overlaps resolve greedily: the longer span wins, then the earlier start, then the
smaller label; a span that loses blocks nothing.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from corpusmill.functions.text import tokens

SENTENCE_END = (".", "!", "?")


# Token pattern for Python's ``re``: ``\w`` is a Unicode letter, number or
# underscore and ``\s`` covers Unicode white space and U+001C to U+001F, the same
# classes as ``TOKEN_PATTERN`` on the JVM side.
TOKEN_RE = re.compile(r"\w+|[^\w\s]")
OFFSET_TYPE = ArrayType(StructType([
    StructField("token", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("sentence", IntegerType()),
]))


def offsets_of(text: str | None) -> list[dict] | None:
    """Tokens of ``text`` with character offsets and sentence numbers (a new sentence
    starts after a ``.``, ``!`` or ``?`` token)."""
    if text is None:
        return None
    out = []
    sentence = 0
    for m in TOKEN_RE.finditer(text):
        tok = m.group()
        out.append({"token": tok, "start": m.start(), "end": m.end(), "sentence": sentence})
        if tok in SENTENCE_END:
            sentence += 1
    return out


OFFSET_ARROW_TYPE = pa.list_(pa.struct([("token", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sentence", pa.int32())]))

# Texts whose tokens are Python objects at the same time; a batch has 10,000 texts.
OFFSET_ROWS = 250


@arrow_udf(OFFSET_TYPE)
def _offsets_batch(texts: pa.Array) -> pa.Array:
    pieces = [pa.array([offsets_of(t) for t in texts.slice(i, OFFSET_ROWS).to_pylist()], OFFSET_ARROW_TYPE)
              for i in range(0, len(texts), OFFSET_ROWS)]
    return pa.concat_arrays(pieces) if pieces else pa.array([], OFFSET_ARROW_TYPE)


# Evaluated once where it is written (see ``corpusmill.functions.unicode``).
_offsets_once = _offsets_batch.asNondeterministic()


def token_offsets(text: str | Column) -> Column:
    """Array of ``struct(token, start, end, sentence)`` for a text, in order.

    Spark has no regular-expression function that reports match positions, so
    offsets come from one linear pass of Python's ``re`` per text, Arrow-batched.
    """
    return _offsets_once(F.col(text) if isinstance(text, str) else text)


def token_table(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token: ``(id, position, token, start, end, sentence)``."""
    return (df.select(F.col(id_col), F.posexplode(token_offsets(text_col)).alias("position", "t"))
            .select(id_col, F.col("position").cast("int"), "t.token", "t.start", "t.end", "t.sentence"))


def resolve_overlaps(spans: Column) -> Column:
    """Greedy overlap removal over ``struct(start, end, label)`` spans; result sorted by start."""
    keyed = F.sort_array(F.array_distinct(F.transform(spans, lambda s: F.struct(
        (s["start"] - s["end"]).alias("neg_len"), s["start"].alias("start"), s["label"].alias("label"),
        s["end"].alias("end")))))
    empty = F.array().cast("array<struct<neg_len:int,start:int,label:string,end:int>>")
    chosen = F.aggregate(keyed, empty, lambda acc, s: F.when(
        F.exists(acc, lambda a: (a["start"] < s["end"]) & (s["start"] < a["end"])), acc
    ).otherwise(F.concat(acc, F.array(s))))
    by_start = F.sort_array(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                   s["label"].alias("label"))))
    return by_start


def phrase_tokens(phrase: Column) -> Column:
    """Lower-cased tokens of a phrase.

    Lower-casing comes last, since it can turn one letter into a letter and a mark that is no word character.
    """
    return F.transform(tokens(phrase), F.lower)


def lowered_tokens(offsets: Column) -> Column:
    """Lower-cased tokens of an offsets array."""
    return F.transform(offsets, lambda t: F.lower(t["token"]))


def match_own_phrases(offsets: Column, lowered: Column, phrases: Column) -> Column:
    """Spans where each row's own phrases occur, on token boundaries, ignoring case.

    ``offsets`` and ``lowered`` are columns already holding the row's token
    offsets and lower-cased tokens (compute them once, in their own columns; the
    expression below refers to them for every candidate position).  ``phrases``
    is an array of ``struct(label, phrase)``.  Returns resolved spans
    ``struct(start, end, label)`` sorted by start.
    """
    n = F.size(offsets)
    prepared = F.filter(F.transform(phrases, lambda p: F.struct(p["label"].alias("label"),
                                                                phrase_tokens(p["phrase"]).alias("pt"))),
                        lambda p: F.size(p["pt"]) > 0)

    def matches(p):
        k = F.size(p["pt"])
        first = p["pt"][0]
        positions = F.when(n >= k, F.sequence(F.lit(1), n - k + 1)).otherwise(F.array().cast("array<int>"))
        hits = F.filter(positions, lambda i: (F.element_at(lowered, i) == first)
                        & (F.slice(lowered, i, k) == p["pt"]))
        return F.transform(hits, lambda i: F.struct(
            F.element_at(offsets, i)["start"].alias("start"),
            F.element_at(offsets, i + k - 1)["end"].alias("end"),
            p["label"].alias("label")))

    candidates = F.flatten(F.transform(prepared, matches))
    return resolve_overlaps(candidates)


def with_span_text(spans: Column, text: Column) -> Column:
    """Add the matched substring to each span."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                 s["label"].alias("label"),
                                                 F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("text")))


def encode_categories(labels: Column, vocabulary: Column) -> Column:
    """Map every label of the array ``vocabulary`` to 1.0 when the row lists it, else 0.0."""
    return F.map_from_arrays(vocabulary, F.transform(vocabulary, lambda v: F.when(F.array_contains(labels, v), 1.0).otherwise(0.0)))
