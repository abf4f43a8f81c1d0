"""Finds secrets in texts by known forms and by how badly a tokenizer compresses them.

Assignments of passwords and tokens, access keys and long hexadecimal strings are found by
their form.  Other strings of letters and digits are encoded with a public byte-pair
vocabulary: words and names take few tokens, random strings take one for every one or two
characters.  They are found inside links, paths and names too, and each part of a dotted token by
itself.  Digests, UUIDs and numbers are known identifiers, not secrets.

Null and empty texts hold none.  Every row is searched by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import documents
from corpusmill.session import spread

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{14,}={0,2}")
#: Parts of a candidate with the marks behind them; very long ones are encoded in slices.
PART = re.compile(r"([A-Za-z0-9]{1,200})[+/_=-]*")
#: Digests of the usual lengths and UUIDs.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                        r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9+/_=-])")
MIN_RANDOM = 16
#: Random strings have fewer characters to a token.
MAX_RATIO = 2.0
#: Short parts next to a random one belong to it unless they miss the ratio by more characters than this.
SLACK = 2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _excess(part: re.Match, encoding: tiktoken.Encoding) -> float:
    """Characters that a part is short of the ratio of words; positive for random ones."""
    text = part[1]
    tokens = len(encoding.encode_ordinary(text))
    if text.isalpha() and text.isupper():
        tokens = min(tokens, len(encoding.encode_ordinary(text.lower())))
    excess = MAX_RATIO * tokens - len(part[0])
    return min(excess, 0) if text.isdigit() else excess


def _random_spans(candidate: str, encoding: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """Places of the random stretches of a candidate, which may have words and numbers around them."""
    parts = list(PART.finditer(candidate))
    excess = [_excess(p, encoding) for p in parts]
    ranges = [(0, len(parts))]
    while ranges:
        lo, hi = ranges.pop()
        best, first, last, total, start = 0.0, lo, lo, 0.0, lo
        for i in range(lo, hi):
            if total <= 0:
                total, start = 0.0, i
            total += excess[i]
            if total > best:
                best, first, last = total, start, i + 1
        if not best:
            continue
        while first > lo and excess[first - 1] >= -SLACK:
            first -= 1
        while last < hi and excess[last] >= -SLACK:
            last += 1
        begin = parts[first].start() if first else 0
        end = parts[last - 1].end(1) if last < len(parts) else len(candidate)
        if end - begin >= MIN_RANDOM:
            yield begin, end
        ranges += [(lo, first), (last, hi)]


def find_secrets(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """(start, end, kind) in order of start, then kind as in ``KINDS``; ends are exclusive."""
    text = text or ""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    rest, at = [], 0
    for start, end in sorted([(s, e) for s, e, _ in spans] + [m.span() for m in IDENTIFIER.finditer(text)]):
        if end > at:
            rest += [text[at:start], " " * (end - max(at, start))]
            at = end
    for m in CANDIDATE.finditer("".join([*rest, text[at:]])):
        spans += [(m.start() + s, m.start() + e, 3) for s, e in _random_spans(m[0], encoding)]
    return [(s, e, KINDS[k]) for s, e, k in sorted(spans, key=lambda x: (x[0], x[2]))]


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: its id and ``secrets``, an array of (start, end, kind).

    ``vocabulary`` is the path of a ``.tiktoken`` file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.  Its content is sent to the executors.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(content.value)
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "secrets": [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, encoding)] for t in b["text"]]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).mapInPandas(
        search, f"id {id_type}, secrets array<struct<start:int,end:int,kind:string>>").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["kind"] != "random")
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(by_form), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))
