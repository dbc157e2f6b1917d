"""Vectorised hashes of the words and word windows of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from attribly.llm.common import mix64

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(factors, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after the other, and where each text starts and
    the last one ends.  A null text has no bytes."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.empty(0, np.uint8)
    return data, starts - starts[0]


def word_hashes(texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the words of all texts, in order: a 64-bit hash, first byte, end byte
    (both counted over all texts); and the number of the first word of each text
    with the number of words at the end.

    The hash is a polynomial over the word's bytes modulo 2**64, taken from
    running sums; with ``lower``, A to Z count as a to z.  ``space`` marks the
    bytes that stand between words.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    word = np.concatenate(([False], ~space[data], [False]))
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | fresh))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | fresh))
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        values = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
        np.cumsum(values * _powers(BASE, len(data)), dtype=np.uint64, out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), len(data))[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``width`` word hashes; the caller leaves
    out those that cross the end of a text."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total = total * np.uint64(BASE) + hashes[k : k + n]
    return mix64(total)
