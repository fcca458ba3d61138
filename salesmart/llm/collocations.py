"""Phrases whose words stand together far more often than their own counts suggest.

Toivonen's method: a sample, searched with a lower threshold, proposes the
frequent phrases. One pass over all texts then counts them exactly, and with
them their negative border: the phrases that occur and whose two longest parts
are proposed though they are not. A border phrase that turns out frequent is a
failure of the sample: it may be part of longer frequent phrases that were
never counted. Further passes count just those, until no new one is frequent.

Phrases are counted by 64-bit hashes; the texts of the frequent ones are read
off at the end. Tasks know the proposed phrases by a bit table of fixed size.
Where two phrases share a bit, more is counted than needed, never less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import Texts, Words, mix, slices, words
from salesmart.session import let_workers_import, new_run_dir

LONGEST = 5
UNKNOWN = "und"

#: Bits of the table that holds the proposed phrases, and the bytes of it that one group makes.
BITS = 1 << 26
BLOCK = 1 << 16
#: Counters that a task holds before it passes them on.
HELD = 4_000_000

#: Shares of the documents in which the frequent phrases are looked up, one after the other.
SPELLING = (1 / 64, 1.0)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
#: Words are runs of anything but spaces, tabs and breaks. Byte 0 is no separator, so it takes the value of the space.
_TABLE = np.where(_BREAKS, 0, _LOWER).astype(np.uint8)
_TABLE[[0x00, 0x09, 0x20]] = 0x20, 0, 0


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit_table(phrases: DataFrame, earlier: np.ndarray) -> np.ndarray:
    """``earlier`` with the bits of more phrases set; groups make blocks of it, so the driver gets BITS bits at most."""

    def block(part: pd.DataFrame) -> pd.DataFrame:
        at = part["at"].to_numpy() % (BLOCK * 8)
        bits = np.zeros(BLOCK, np.uint8)
        np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        return pd.DataFrame({"block": [part["at"].iloc[0] // (BLOCK * 8)], "bits": [bits.tobytes()]})

    at = phrases.select(F.col("phrase").bitwiseAND(F.lit(BITS - 1)).alias("at")).distinct()
    table = earlier.copy()
    for row in at.groupBy(F.floor(F.col("at") / (BLOCK * 8))).applyInPandas(block, "block long, bits binary").collect():
        table[row.block * BLOCK : (row.block + 1) * BLOCK] |= np.frombuffer(row.bits, np.uint8)
    return table


def _language_keys(languages: list[str | None], found: Words) -> np.ndarray:
    """One key per word, the same for all words of a language."""
    names = [UNKNOWN if x is None else x for x in languages]
    keys = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(names)}
    return np.repeat(np.array([keys[x] for x in names], np.uint64), np.diff(found.bounds))


def _phrases(texts: Texts, found: Words, keys: np.ndarray, known: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first word, hash, new) of the phrases of 1, 2, ... words whose two longest parts are ``known``.

    Those that ``before``, the table of the last pass, led to as well aren't new.
    """
    breaks = np.flatnonzero(_BREAKS[texts.data])
    piece = np.searchsorted(breaks, found.starts) + found.rows()  # both grow along the texts
    at, hashes = np.arange(len(found.hashes)), mix(found.hashes ^ keys)
    counted = np.full(len(at), before is not None)
    for length in range(1, LONGEST + 1):
        yield at, hashes, ~counted
        if length == LONGEST:
            return
        inside = _has(known, hashes)
        both = inside[:-1] & inside[1:] & (at[1:] == at[:-1] + 1)
        if length == 1:
            both &= piece[1:] == piece[:-1]
        go = np.flatnonzero(both)
        if before is not None:
            counted &= _has(before, hashes)
        counted = counted[go] & counted[go + 1]
        hashes = mix(hashes[go] * _BASE + found.hashes[at[go] + length])
        at = at[go]


def _sums(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else np.zeros(0, np.int64)


def _count(documents: DataFrame, known: np.ndarray, before: np.ndarray | None, least: int) -> DataFrame:
    """(phrase, n) of the new phrases with at least ``least`` occurrences; the empty phrase stands before every word."""
    shared = documents.sparkSession.sparkContext.broadcast((known, before))

    def run(batches):
        known, before = shared.value
        held: tuple[list, list] = [], []

        def rows():
            keys, counts = _sums(*held)
            held[0][:], held[1][:] = [keys], [counts]
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["phrase", "n"])

        for batch in batches:
            languages = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                found = words(part, _TABLE)
                keys = _language_keys(languages[part.lo : part.hi], found)
                new = [h[fresh] for _, h, fresh in _phrases(part, found, keys, known, before)]
                if before is None:
                    new.append(mix(keys))
                got, n = np.unique(np.concatenate(new), return_counts=True)
                held[0].append(got)
                held[1].append(n)
                if sum(map(len, held[0])) > HELD:
                    done = rows()
                    if done.num_rows > HELD // 2:
                        yield done
                        held[0].clear(), held[1].clear()
        if held[0]:
            yield rows()

    return documents.select("lang", "text").mapInArrow(run, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _spell(documents: DataFrame, frequent: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """(phrase, lang, words) of the ``frequent`` phrases that are ``wanted``, once or more."""
    shared = documents.sparkSession.sparkContext.broadcast((frequent, wanted))

    def run(batches):
        frequent, wanted = shared.value
        seen: set[int] = set()
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                found = words(part, _TABLE)
                rows, lower = found.rows(), _LOWER[part.data].tobytes()
                keys = _language_keys(languages[part.lo : part.hi], found)
                out: list[tuple[int, str | None, str]] = []
                levels = [(-1, np.arange(len(keys)), mix(keys))]
                levels += [(k, at, h) for k, (at, h, _) in enumerate(_phrases(part, found, keys, frequent, None))]
                for last, at, hashes in levels:
                    inside = np.flatnonzero(_has(wanted, hashes))
                    got, first = np.unique(hashes[inside], return_index=True)
                    for key, i in zip(got.view(np.int64).tolist(), at[inside[first]].tolist(), strict=True):
                        if key not in seen:
                            seen.add(key)
                            spelt = b" ".join(lower[found.starts[j] : found.ends[j]] for j in range(i, i + last + 1))
                            out.append((key, languages[part.lo + rows[i]], spelt.decode()))
                if len(seen) > HELD // 4:
                    seen.clear()
                if out:
                    columns = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], names=["phrase", "lang", "words"])

    return documents.select("lang", "text").mapInArrow(run, "phrase long, lang string, words string")


def frequent_phrases(documents: DataFrame, least: int = 100, sample: float = 0.1) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to five words that occur at least ``least`` times in a language.

    ``documents`` has text and lang (null: ``und``). Letters A-Z are
    lower-cased; phrases don't cross punctuation or line ends, and their words
    are joined by one space. Overlapping occurrences and repeated rows all
    count; null texts are empty. The empty phrase counts all words of its
    language. ``sample`` is the share of documents that proposes phrases; it
    affects the speed alone.
    """
    spark = documents.sparkSession
    let_workers_import(spark)
    folder = new_run_dir(spark, "phrases")
    some = documents.sample(sample, seed=7)

    # a third of the expected count finds nearly all phrases that are frequent overall
    known, before = np.zeros(BITS // 8, np.uint8), None
    for _ in range(LONGEST):
        found = _bit_table(_count(some, known, before, max(2, int(least * sample / 3))), known)
        known, before = found, known
        if (known == before).all():
            break

    before = None
    for step in range(LONGEST):  # the k-th pass makes the counts of k words complete
        _count(documents, known, before, least).write.parquet(f"{folder}/counts/{step}")
        found = _bit_table(spark.read.schema("phrase long, n long").parquet(f"{folder}/counts/{step}"), known)
        known, before = found, known
        if (known == before).all():
            break

    # few documents hold nearly all frequent phrases; all are searched for the rest alone, so that none is read off by every task
    missing = counts = spark.read.schema("phrase long, n long").parquet(*[f"{folder}/counts/{k}" for k in range(step + 1)])
    frequent = _bit_table(counts, np.zeros_like(known))
    for step, share in enumerate(SPELLING):
        wanted = _bit_table(missing, np.zeros_like(known)) if step else frequent
        spelt = _spell(documents.sample(share, seed=11), frequent, wanted)
        spelt = spelt.groupBy("phrase").agg(F.min_by(F.struct("lang", "words"), F.col("words")).alias("as"))
        missing.join(spelt, "phrase").select("phrase", F.coalesce("as.lang", F.lit(UNKNOWN)).alias("lang"), "as.words", "n").write.parquet(f"{folder}/phrases/{step}")
        missing = counts.join(spark.read.parquet(f"{folder}/phrases/{step}"), "phrase", "left_anti")
    return spark.read.parquet(*[f"{folder}/phrases/{k}" for k in range(len(SPELLING))]).select("lang", F.col("words").alias("phrase"), "n")


def with_score(cuts: DataFrame) -> DataFrame:
    """``cuts`` with score = floor(1000 * a * n / (l * r)), without rounding; the products may have 38 digits."""
    a, n, l, r = (f"cast({x} as decimal(18,0))" for x in "anlr")
    return cuts.withColumn("score", F.expr(f"({a} * {n} * cast(1000 as decimal(4,0))) div ({l} * {r})"))


def find_collocations(documents: DataFrame, least: int = 100, top: int = 2000, sample: float = 0.1) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by association of their parts.

    Returns (lang, rank, phrase, a, l, r, n, score): the phrase occurs a times,
    its parts l and r times, and the language has n words. Of all cuts in two
    parts the one with the lowest score counts, of equal ones the first. A
    phrase that a longer one holds at every occurrence is left out. For ties,
    words and odd rows see ``frequent_phrases``; no text gives no rows.
    """
    found = frequent_phrases(documents, least, sample)
    total = found.filter("phrase = ''").select("lang", "n")
    phrases = found.select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a")).filter(F.size("words") > 1)

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inner = F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1)))
    held = phrases.filter(F.size("words") > 2).select("lang", inner.alias("phrase"), "a").distinct()
    kept = phrases.join(held, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    lowest = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    scored = with_score(cuts.join(total, "lang")).groupBy("lang", "phrase", "a").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
