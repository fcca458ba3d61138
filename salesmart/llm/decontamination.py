"""Benchmark passages in documents, found with an FM-index per shard of text.

A window is ``WINDOW`` consecutive words of a benchmark item (all its words if
it has fewer). Tasks index their documents shard by shard: words become
symbols of the benchmark's own vocabulary, and since a word outside it can be
in no window, such words only separate the runs that are indexed. The sorted
suffixes of a shard give its Burrows-Wheeler transform, over which a wavelet
matrix answers ranks. All windows are searched backwards at once; occurrences
are located by walking to sampled suffix positions, and overlapping ones are
merged into spans.

The benchmark is taken in blocks of bounded size, one narrow pass over the
documents for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns
from salesmart.llm.text import Texts, Words, slices, words

WINDOW = 10
SAMPLE_EVERY = 8


class Windows:
    """The windows of a block of benchmark items as rows of symbols 1..n of the block's vocabulary."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        self.ids = np.array(ids, object)
        rows, items = [], []
        for part in slices(pa.array(texts, pa.string())):
            found = words(part)
            for i in range(part.hi - part.lo):
                h = found.hashes[found.bounds[i] : found.bounds[i + 1]]
                if len(h):
                    width = min(WINDOW, len(h))
                    rows.append(np.zeros((len(h) - width + 1, WINDOW), np.uint64))
                    rows[-1][:, WINDOW - width :] = np.lib.stride_tricks.sliding_window_view(h, width)
                    items.append(np.full(len(rows[-1]), part.lo + i))
        table = np.concatenate([*rows, np.zeros((0, WINDOW), np.uint64)])
        self.vocabulary = np.unique(table[table != 0])
        symbols = np.where(table != 0, np.searchsorted(self.vocabulary, table) + 1, 0)
        self.symbols, same = np.unique(symbols, axis=0, return_inverse=True) if len(symbols) else (symbols, np.zeros(0, int))
        order = np.argsort(same, kind="stable")
        self.items = np.concatenate([*items, np.zeros(0, int)])[order]
        self.first = np.searchsorted(same[order], np.arange(len(self.symbols) + 1))
        self.widths = (self.symbols > 0).sum(1)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Symbols of words; 0 for those in no window."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; each 0 counts as a separator of its own."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() - 1 + symbols)
    step = 1
    while True:
        key = rank * (rank.max() + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        place = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = place
        if place[-1] == len(symbols) - 1:
            return order
        step *= 2


class FmIndex:
    """Full-text index of symbols, in which 0 separates texts; the last symbol is 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = self.last
        for bit in reversed(range(alphabet.bit_length())):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(row) - int(ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        every = np.arange(alphabet + 1)
        self.base = np.zeros(alphabet + 1, np.int64)
        self.base = self._descend(every, np.zeros(alphabet + 1, np.int64))
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.positions = sampled, order[sampled]
        self.slot = np.cumsum(sampled) - 1

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            up = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + up, at - up)
        return at

    def before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row that starts with ``symbol`` plus its rank before row ``at``: one step backwards in the text."""
        return self.smaller[symbol] + self._descend(symbol, at) - self.base[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; patterns are right-aligned rows, 0 where they are shorter."""
        lo, hi = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        alive = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            going = alive[patterns[alive, column] > 0]
            symbol = patterns[going, column]
            lo[going], hi[going] = self.before(symbol, lo[going]), self.before(symbol, hi[going])
            alive = alive[lo[alive] < hi[alive]]
        count = hi[alive] - lo[alive]
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - lo[alive], count)
        steps, walking = np.zeros(len(row), np.int64), np.arange(len(row))
        while len(walking := walking[~self.sampled[row[walking]]]):
            row[walking] = self.before(self.last[row[walking]], row[walking])
            steps[walking] += 1
        return np.repeat(alive, count), self.positions[self.slot[row]] + steps


def occurrences(windows: Windows, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(window, first word) of every occurrence of a window within one row of the shard."""
    none = np.zeros(0, np.int64)
    if not len(found.hashes) or not len(windows.symbols):
        return none, none
    size = len(found.hashes)
    symbols = windows.encode(found.hashes)
    inside = np.zeros(size + 1, bool)
    inside[:-1] = symbols > 0
    cut = inside.copy()  # first word of each run of known words within a row
    cut[1:] &= ~inside[:-1]
    edges = found.bounds[:-1]
    cut[edges] = inside[edges]
    starts = np.flatnonzero(cut)
    stops = np.flatnonzero(~inside)
    ends = np.minimum(stops[np.searchsorted(stops, starts)], np.append(starts[1:], size))
    long = ends - starts >= windows.widths.min()
    starts, lengths = starts[long], (ends - starts)[long]
    if not len(starts):
        return none, none
    after = np.cumsum(lengths + 1)  # runs one after the other, a 0 behind each
    place = np.arange(after[-1]) + np.repeat(starts - (after - lengths - 1), lengths + 1)
    text = symbols[np.minimum(place, size - 1)]
    text[after - 1] = 0
    window, position = FmIndex(text, len(windows.vocabulary)).search(windows.symbols)
    return window, place[position]


def _spans(hit: np.ndarray) -> np.ndarray:
    """Flat [start, end, ...] of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))


def _search(windows: Windows, part: Texts, spans: list, cuts: list, items: list) -> tuple[np.ndarray, list, list, list]:
    found = words(part)
    window, first = occurrences(windows, found)
    marks = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.subtract.at(marks, first + windows.widths[window], 1)
    hit = np.cumsum(marks[:-1]) > 0
    row = np.searchsorted(found.bounds, first, "right") - 1
    pairs = np.unique(np.stack([row, window], 1), axis=0)
    out_spans, out_cuts, out_items = [x or [] for x in spans], [x or [] for x in cuts], [x or [] for x in items]
    for i, own in zip(*np.unique(pairs[:, 0], return_index=True), strict=True):
        of_row = pairs[own : np.searchsorted(pairs[:, 0], i, "right"), 1]
        here = hit[found.bounds[i] : found.bounds[i + 1]]
        for a, b in zip(out_spans[i][::2], out_spans[i][1::2], strict=True):
            here[a:b] = True
        out_spans[i] = _spans(here)
        at = np.concatenate([[0], np.cumsum((part.data[part.offsets[i] : part.offsets[i + 1]] & 0xC0) != 0x80)])
        edges = np.empty_like(out_spans[i])
        edges[::2] = found.starts[found.bounds[i] + out_spans[i][::2]]
        edges[1::2] = found.ends[found.bounds[i] + out_spans[i][1::2] - 1]
        out_cuts[i] = at[edges - part.offsets[i]]
        names = {windows.ids[k] for w in of_row for k in windows.items[windows.first[w] : windows.first[w + 1]]}
        out_items[i] = sorted({*out_items[i], *(n for n in names if n is not None)})
    return np.diff(found.bounds), out_spans, out_cuts, out_items


def find_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """``documents`` (with text) with n_words, hit_spans, hit_cuts and hit_items.

    hit_spans are the merged spans of words in benchmark windows, as a flat
    list of first words and the words after the last; hit_cuts the same spans
    in code points; hit_items the sorted
    distinct ids, as text, of the items (item_id, text) that windows came
    from. An item without an id marks words but isn't listed; a null text has
    no words.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    empty = F.array().cast("array<int>"), F.array().cast("array<int>"), F.array().cast("array<string>")
    out = documents
    for k in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k
        rows = benchmark.filter(mine).select(F.col("item_id").cast("string"), "text").distinct().collect()
        shared = documents.sparkSession.sparkContext.broadcast(Windows([r[0] for r in rows], [r[1] for r in rows]))

        def compute(text, spans, cuts, items, shared=shared):
            counts, found = [np.zeros(0, np.int64)], ([], [], [])
            for part in slices(text):
                n, *lists = _search(shared.value, part, *[x[part.lo : part.hi].to_pylist() for x in (spans, cuts, items)])
                counts.append(n)
                for total, new in zip(found, lists, strict=True):
                    total += new
            kinds = pa.int32(), pa.int32(), pa.string()
            return [pa.array(np.concatenate(counts)), *[pa.array(x, pa.list_(t)) for x, t in zip(found, kinds, strict=True)]]

        before = (F.col("hit_spans"), F.col("hit_cuts"), F.col("hit_items")) if k else empty
        out = add_columns(out, [F.col("text"), *before], "n_words long, hit_spans array<int>, hit_cuts array<int>, hit_items array<string>", compute)
    return out


def without_passages(text: Column, cuts: Column) -> Column:
    """The text without the spans of hit_cuts."""
    edges = F.concat(F.array(F.lit(0)), cuts, F.array(F.length(text)))

    def piece(i: Column) -> Column:
        start = F.element_at(edges, 2 * i + 1)
        return F.substring(text, start + 1, F.element_at(edges, 2 * i + 2) - start)

    pieces = F.transform(F.sequence(F.lit(0), (F.size(cuts) / 2).cast("int")), piece)
    return F.when(F.size(cuts) > 0, F.array_join(pieces, "")).otherwise(text)
