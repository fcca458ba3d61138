"""Words of many texts at once, as hashes over Arrow's UTF-8 buffers.

A word is a longest run of ASCII digits, ASCII letters (lower-cased) and any
non-ASCII characters; everything else separates words. Since every byte of a
non-ASCII character is 0x80 or more, that rule holds byte by byte, so NumPy
finds and hashes the words of a whole batch without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: The lower-cased byte for bytes of words, 0 for separators.
LETTERS = np.zeros(256, np.uint8)
for _range in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    LETTERS[_range.start : _range.stop] = _range
LETTERS[0x41:0x5B] = range(0x61, 0x7B)


class Texts(NamedTuple):
    """A slice of a text column: rows lo..hi of the batch and their UTF-8 bytes; nulls are empty."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: hash, first byte, byte after the last; words of row i are bounds[i]..bounds[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[Texts]:
    """Split a string column into runs of at most ``rows`` rows and ``limit`` bytes; a longer text is a run of its own."""
    column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = min(lo + rows, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1))
        yield Texts(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, _CHUNK * 2)
        _powers[:] = [np.multiply.accumulate(np.full(size, b, np.uint64)) for b in (_BASE, _INVERSE)]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: Texts, table: np.ndarray = LETTERS) -> Words:
    """Hash every word of a slice; equal words get equal 64-bit hashes wherever they stand.

    ``table`` gives the value of each byte in a word and 0 for separators.
    """
    data, offsets = texts.data, texts.offsets
    letters = table[data]
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + _CHUNK, len(data))
        while stop < len(data) and letters[stop - 1] and letters[stop]:  # end the chunk between words
            gap = np.flatnonzero(letters[stop : stop + 4096] == 0)
            stop = stop + int(gap[0]) if len(gap) else min(stop + 4096, len(data))
        part = letters[at:stop]
        inside = part != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        first[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[edges]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    none = np.zeros(0, np.int64)
    starts = np.concatenate(starts) if starts else none
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        starts,
        np.concatenate(ends) if ends else none,
        np.searchsorted(starts, offsets),
    )


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of all runs of ``width`` words in each row; a shorter row that has words is one run."""
    h, bounds = found.hashes, found.bounds
    n = np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], counts)
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    left = np.repeat(np.minimum(n, width), counts)
    short = bool((left < width).any())
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total *= _BASE
        total += np.where(left > k, padded[at + k], np.uint64(0)) if short else padded[at + k]
    return mix(total), out_bounds


def word_counts(found: Words, buckets: int) -> np.ndarray:
    """Words of each row by hash bucket."""
    n = len(found.bounds) - 1
    cells = found.rows() * buckets + (found.hashes % np.uint64(buckets)).astype(np.int64)
    return np.bincount(cells, minlength=n * buckets).reshape(n, buckets).astype(np.float32)

