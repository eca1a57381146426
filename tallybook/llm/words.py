"""Vectorised hashing of the words and word shingles of whole texts.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All functions work on one Arrow batch at a time, in slices of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
SHINGLE_WORDS = 5

_U = np.uint64
_BASE, _INVERSE = _U(0x9E3779B97F4A7C15), _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_VALUE[_SPACE] = 0
_PLACE = np.random.default_rng(8).integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | _U(1)
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, end row, UTF-8 bytes, offsets of the rows in them.

    Nulls are empty texts. A slice has at least one row, however long its text.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where each text's words begin among them."""
    n = len(data)
    while len(_powers[0]) <= n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.concatenate([_powers[k], _powers[k] * (_powers[k][-1:] * factor)])
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, _U)
    np.cumsum(_VALUE[data] * _powers[0][:n], out=sums[1:])
    return mixed((sums[last + 1] - sums[first]) * _powers[1][first]), np.searchsorted(first, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's set of five-word shingles, as sorted 64-bit hashes.

    A text with one to four words has one shingle, its whole word sequence; a
    text without words has none.
    """
    words, starts = word_hashes(data, offsets)
    full = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(full, _U)
    for k in range(SHINGLE_WORDS):
        runs += words[k : k + full] * _PLACE[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            whole = words[a:b] * _PLACE[: b - a]
            out.append(mixed(whole.sum(keepdims=True) + _PLACE[-1] * _U(b - a)) if b > a else whole)
    return out
