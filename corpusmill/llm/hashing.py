"""Hashes of words and word runs for whole Arrow batches of texts.

A word's hash is a polynomial over its bytes, read off running sums, so that all words of a
batch are hashed by a few array operations.  Words are runs of bytes other than ASCII white
space; A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers; the multipliers are those of the splitmix generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(_BASE))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """One array of word hashes for each text; empty for null."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _chunk(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    size = len(data)
    if not size:
        yield from (np.empty(0, np.uint64) for _ in offsets[1:])
        return
    word = ~_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    power, inverse = _powers(1 << (size - 1).bit_length() if size > CHUNK_BYTES else CHUNK_BYTES)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * power[:size], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    yield from np.split(hashes, np.searchsorted(starts, offsets[1:-1]))


def word_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, in text order; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    out = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(_BASE) + words[k:len(words) - length + 1 + k])
    return out


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words."""
    return np.unique(word_runs(words, length))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``; equal words have equal hashes wherever they stand."""
    size = len(data)
    power, inverse = _powers(1 << (size - 1).bit_length() if size > CHUNK_BYTES else CHUNK_BYTES)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * power[:size], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * inverse[starts])
