"""Near-duplicate documents by ProbMinHash over word shingles.

Every distinct run of five words is an element. An element's arrivals are a
Poisson process with its weight as the rate, seeded by the element itself;
each arrival falls into one of ``SLOTS`` slots, which keep their earliest one.
A process stops as soon as its next arrival is later than what all slots hold.
Two texts share a slot's element with their probability Jaccard similarity.
All elements weigh the same here, however often a text repeats them, so that
this is the plain similarity of the two sets, by which pairs are judged.

Slots are grouped into bands, texts that agree on a band are candidates, and
exact set similarity decides. Equal texts are one class from the start.
Within a band, all texts are first compared with one central text. Only texts
that this leaves in different components are then paired with each other, and
an outline of their shingles rules out most pairs that can't reach the
threshold, never one that does. So a group of thousands of near copies costs
about as many comparisons as it has members, and no candidate is missed for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns
from salesmart.llm.text import Words, mix, shingles, slices, words
from salesmart.operators.components import connected_components
from salesmart.session import shared_dir

SHINGLE = 5
BANDS, PER_BAND = 16, 5
SLOTS = BANDS * PER_BAND
ROWS = 4096
#: Bits of an outline. Texts of more than about twice as many words are always compared exactly.
OUTLINE = 1024


def _elements(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct elements of each row."""
    key = mix(hashes + row.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(key)
    first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])[: len(key)])
    return hashes[order[first]], row[order[first]]


def signatures(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The element that came first in each slot of each row, as rows x SLOTS; 0 for rows without elements."""
    earliest = np.full(rows * SLOTS, np.inf)
    winner = np.zeros(rows * SLOTS, np.uint64)
    time = np.zeros(len(hashes))
    arrival = 0
    while len(hashes):
        arrival += 1
        draw = mix(hashes + np.uint64(arrival * 0x9FB21C651E98DF25 % 2**64))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
        slot = row * SLOTS + (mix(draw) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = hashes[won]
        going = time < earliest.reshape(rows, SLOTS).max(1)[row]
        hashes, row, weight, time = hashes[going], row[going], weight[going], time[going]
    return winner.reshape(rows, SLOTS)


def _sequence(found: Words, seed: int) -> np.ndarray:
    """A hash of each row's words in order."""
    place = np.arange(len(found.hashes)) - np.repeat(found.bounds[:-1], np.diff(found.bounds))
    keyed = mix(found.hashes + place.astype(np.uint64) * np.uint64(2 * seed + 0x9E3779B97F4A7C15))
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(keyed, dtype=np.uint64)])[found.bounds]).view(np.int64)


def _sign(text: pa.Array) -> list[pa.Array]:
    content, bands, filled = [], [], []
    for part in slices(text, rows=ROWS):
        found = words(part)
        rows = part.hi - part.lo
        hashes, bounds = shingles(found, SHINGLE)
        hashes, row = _elements(hashes, np.repeat(np.arange(rows), np.diff(bounds)))
        slots = signatures(hashes, row, np.ones(len(hashes)), rows)
        keys = np.full((rows, BANDS), np.arange(BANDS), np.uint64)
        for k in range(PER_BAND):
            keys = mix(keys * np.uint64(31) + slots[:, k::PER_BAND])
        bands.append(keys.view(np.int64))
        content.append(np.stack([_sequence(found, 0), _sequence(found, 1)], 1))
        filled.append(np.diff(found.bounds) > 0)

    def lists(parts: list[np.ndarray], width: int) -> pa.Array:
        flat = np.concatenate([*parts, np.zeros((0, width), np.int64)])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, width, dtype=np.int32)), pa.array(flat.ravel()))

    return [lists(content, 2), lists(bands, BANDS), pa.array(np.concatenate([*filled, np.zeros(0, bool)]))]


def _shingle_sets(text: pa.Array) -> list[pa.Array]:
    """The sorted shingles of each text, and their outline: whether the number of shingles in each of ``OUTLINE`` slots is odd, then their number."""
    sets, outlines = [], []
    for part in slices(text):
        hashes, bounds = shingles(words(part), SHINGLE)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            found = np.unique(short[a:b])
            odd = np.bincount(found % OUTLINE, minlength=OUTLINE) & 1
            sets.append(found.tobytes())
            outlines.append(np.append(np.packbits(odd.astype(bool)).view(np.int64), len(found)))
    return [pa.array(sets, pa.binary()), pa.array(outlines, pa.list_(pa.int64()))]


def _similarities(left: pa.Array, right: pa.Array) -> list[pa.Array]:
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.sort(np.concatenate([x, y]))
        shared = int((both[1:] == both[:-1]).sum())
        out[i] = shared / max(1, len(both) - shared)
    return [pa.array(out)]


def _alike(a: str, b: str, threshold: float) -> str:
    """SQL for whether two outlines allow a similarity of ``threshold``.

    A slot that is odd in one text alone holds a shingle that the other lacks,
    so these slots never outnumber the differences. Two sets of n shingles
    together reach the threshold t with up to n * (1 - t) / (1 + t) differences.
    """
    words = OUTLINE // 64
    differences = " + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range(words))
    return f"{differences} <= ({a}[{words}] + {b}[{words}]) * {(1 - threshold) / (1 + threshold) + 1e-9}D"


def find_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, group_id, kept) for every document (doc_id, text).

    group_id is the smallest doc_id of the texts that links of at least
    ``threshold`` similarity connect, and kept marks that document. Texts with
    equal words are always linked; texts under five words only to those. A
    null text and one without words are in no group but their own.
    """
    shared_dir(documents.sparkSession)
    source = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    signed = (
        add_columns(source, [F.col("text")], "content array<long>, bands array<long>, filled boolean", _sign)
        .drop("text")
        .checkpoint(eager=True)
    )
    # one text for each sequence of words
    firsts = signed.filter("filled").groupBy("content").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")).checkpoint(eager=True)

    entries = firsts.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    entries = entries.join(shared, "band").checkpoint(eager=True)
    weight = entries.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = entries.join(weight, "id").groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("least"))).alias("c"))
    stars = (
        entries.join(centres.select("band", (-F.col("c.least")).alias("centre")), "band")
        .filter("id <> centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        .distinct()
    )
    sets = add_columns(source.join(weight.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), [F.col("text")], "shingles binary, outline array<long>", _shingle_sets)
    sets = sets.select(F.col("doc_id").alias("id"), "shingles", "outline").checkpoint(eager=True)

    def linked(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        compared = add_columns(pairs.join(left, "a").join(right, "b"), [F.col("left"), F.col("right")], "similarity double", _similarities)
        return compared.filter(F.col("similarity") >= threshold).select("a", "b")

    near = linked(stars).checkpoint(eager=True)
    parts = connected_components(near, "a", "b")

    placed = entries.join(parts, entries["id"] == parts["node"], "left").select("band", "id", F.coalesce("component_id", "id").alias("part"))
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high").select("band")
    placed = placed.join(split, "band").join(sets.select("id", "outline"), "id").join(firsts.select("id", "bands"), "id")
    placed = placed.withColumn("earlier", F.slice("bands", 1, F.array_position("bands", F.col("band")).cast("int") - 1)).drop("bands").checkpoint(eager=True)
    # a pair that shares several bands is made in the first of them alone
    condition = f"x.band = y.band and x.part < y.part and {_alike('x.outline', 'y.outline', threshold)} and not arrays_overlap(x.earlier, y.earlier)"
    across = placed.alias("x").join(placed.alias("y"), F.expr(condition)).select(F.expr("least(x.id, y.id) a"), F.expr("greatest(x.id, y.id) b"))
    rest = linked(across.distinct().join(stars, ["a", "b"], "left_anti")).checkpoint(eager=True)

    classes = firsts.join(parts, firsts["id"] == parts["node"], "left").select("content", "id", F.coalesce("component_id", "id").alias("group_id"))
    if not rest.isEmpty():
        # these links join whole components, of which far fewer are left than texts
        part = classes.select("id", "group_id")
        ends = rest.join(part.toDF("a", "x"), "a").join(part.toDF("b", "y"), "b")
        joined = connected_components(ends, "x", "y")
        classes = classes.join(joined, classes["group_id"] == joined["node"], "left").select("content", F.coalesce("component_id", "group_id").alias("group_id"))
    return (
        signed.select("doc_id", F.when(F.col("filled"), F.col("content")).alias("content"))
        .join(classes.select("content", "group_id"), "content", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
        .withColumn("kept", F.col("doc_id") == F.col("group_id"))
    )
