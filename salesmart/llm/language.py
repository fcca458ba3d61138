"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton, which accepts
exactly the substrings of that text. A new text is parsed into phrases, each
the longest match that the automaton still accepts; text of the same language
needs few long phrases. The language with the fewest phrases, normalised by
the length of its labelled text (phrases x log2(length) / letters, the
cross-entropy estimate of Ziv and Merhav), wins.

Automata are stored as complete transition tables over bytes: a missing
transition leads to where the next phrase starts and carries a mark, so one
table look-up per letter and language parses many texts in lockstep. Phrases
end at every 512th letter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.columns import add_columns, held_out
from salesmart.llm.text import LETTERS, Texts, slices

PIECE = 512
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    """Symbol of each byte: 0 separates words, the last one stands for bytes no labelled text has."""
    width: int
    tables: list[np.ndarray]
    bits: np.ndarray
    """log2 of the length of each language's labelled text."""


def _letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of letters with one separator after each word, and the bounds of each row."""
    found = LETTERS[texts.data]
    found[found < 0x3A] = 0  # digits separate words here
    inside = found != 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    total = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], total[texts.offsets]


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """Complete transition table of the suffix automaton: 2 * row offset of the next state, plus 1 where a phrase ends."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 != length[q]:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    start = np.zeros(width, np.int32)
    for c, q in step[0].items():
        start[c] = 2 * q * width
    table = np.tile(start + 1, (len(step), 1)).astype(np.int32)
    for state, out in enumerate(step):
        for c, q in out.items():
            table[state, c] = 2 * q * width
    return table.ravel()


def build(examples: dict[str, list[str]], letters: int = 32_768) -> LanguageModel:
    """A model from example texts by language; each automaton takes about ``letters`` bytes at most."""
    streams = {}
    for language in sorted(examples):
        parts = [_letters(s)[0] for s in slices(pa.array([t.lower() for t in examples[language]], pa.string()))]
        stream = np.concatenate([*parts, np.zeros(0, np.uint8)])[:letters]
        if len(stream):
            streams[language] = stream
    used = np.unique(np.concatenate([np.zeros(1, np.uint8), *streams.values()]))
    codes = np.full(256, len(used), np.uint8)
    codes[used] = np.arange(len(used))
    width = len(used) + 1
    tables = [_automaton(codes[s].tolist(), width) for s in streams.values()]
    return LanguageModel(list(streams), codes, width, tables, np.log2([max(2, len(s)) for s in streams.values()]))


def train(documents: DataFrame, texts_per_language: int = 48, letters: int = 32_768) -> LanguageModel:
    """Learn from labelled documents (doc_id, text, lang) that are not held out.

    The sample is bounded: per language the ``texts_per_language`` texts with
    the smallest hashed ids, texts of up to 20,000 characters first, and
    ``letters`` bytes of them.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.length("text") > 20_000, F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("lang", "doc_id", F.row_number().over(order).alias("n")).filter(F.col("n") <= texts_per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").distinct().collect()]
    examples: dict[str, list[str]] = {}
    for r in sorted(labelled.filter(F.col("doc_id").isin(ids)).select("lang", "doc_id", "text").collect() if ids else []):
        examples.setdefault(r.lang, []).append(r.text)
    return build(examples, letters)


def phrase_counts(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each row needs in each language, and its number of letters and separators."""
    letters, bounds = _letters(texts)
    symbols = model.codes[letters].astype(np.int32)
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE)
    row = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, size = bounds[row] + nth * PIECE, np.minimum(PIECE, sizes[row] - nth * PIECE)
    order = np.argsort(-size, kind="stable")
    start, size, row = start[order], size[order], row[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(PIECE), "right")
    lanes = [(t, np.zeros(len(row), np.int32), np.ones(len(row), np.int32)) for t in model.tables]
    for k in range(PIECE):
        n = active[k]
        if not n:
            break
        now = symbols[start[:n] + k]
        for table, state, count in lanes:
            at = table[state[:n] + now]
            count[:n] += at & 1
            np.right_shift(at, 1, out=state[:n])
    return np.stack([np.bincount(row, c, len(sizes)) for _, _, c in lanes], 1), sizes


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there was nothing to learn from. The score is 1 minus the ratio
    of the best to the second-best normalised phrase count (1 if only one
    language is known); ties go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(text, has_letters):
        model = shared.value
        names, scores = [], []
        for part in slices(text):
            known = np.asarray(has_letters[part.lo : part.hi].fill_null(False))
            if not model.languages:
                known = np.zeros(len(known), bool)
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            else:
                counts, sizes = phrase_counts(model, part)
                cost = counts * model.bits / np.maximum(sizes, 1)[:, None]
                best = cost.argmin(1)
                ranked = np.sort(cost, 1)
                score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12) if len(model.languages) > 1 else np.ones(len(known))
            names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip(score, 0, 1), 0.0))
        return [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]

    return add_columns(documents, [F.lower("text"), F.col("text").rlike(r"\p{L}")], "lang_pred string, score double", compute)
