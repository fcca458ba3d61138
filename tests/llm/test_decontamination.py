from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.decontamination import FmIndex, find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items):
    found, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        width = min(10, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(found) - width + 1):
            if tuple(found[i : i + width]) in windows:
                hit.update(range(i, i + width))
                names.add(name)
    return len(found), len(hit), sorted(str(n) for n in names if n is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 400)
    text[-1] = 0
    patterns = np.array([[0, 0, 1], [0, 2, 1], [1, 2, 3], [3, 3, 3], [1, 1, 2]])
    window, position = FmIndex(text, 3).search(patterns)
    expected = {
        (k, i) for k, p in enumerate(patterns) for q in [p[p > 0].tolist()] for i in range(400) if text[i : i + len(q)].tolist() == q
    }
    assert set(zip(window.tolist(), position.tolist(), strict=True)) == expected and len(window) == len(expected)


def _sample():
    """Made-up texts over a small vocabulary, with passages copied from made-up benchmark items."""
    rng = random.Random(4)
    say = lambda n, v: " ".join(rng.choice(v) for _ in range(n))
    common = ["a", "B", "c3", "é", "dd"]
    items = [(i, say(rng.choice([12, 25, 40]), [*common, "x", "y", "zz"])) for i in range(8)]
    items += [(20, "only four Words here"), (21, None), (22, ""), (3, items[3][1]), (None, "nameless passage"), (23, "ab " * 15)]
    documents = [None, "", "...", "ab", "ab " * 40, "only four words, HERE only four words here", "see the nameless  passage."]
    for _ in range(60):
        item = _words(rng.choice(items)[1])
        at = rng.randrange(len(item) + 1)
        documents.append(f"{say(rng.randrange(30), common)} {', '.join(item[at : at + rng.randrange(8, 25)])}\n{say(rng.randrange(30), common)}")
    return documents, items


def test_matches_brute_force_in_one_and_in_many_blocks(spark):
    texts, items = _sample()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("hit_items", F.lit("an unrelated column"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 300):
        got = {r.doc_id: r for r in find_passages(documents, benchmark, block).collect()}
        for i, text in enumerate(texts):
            spans = got[i].hit_spans
            assert (got[i].n_words, sum(spans[1::2]) - sum(spans[::2]), got[i].hit_items) == _expected(text, items)


def test_removed_text_keeps_the_rest(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    documents = spark.createDataFrame([(1, f"Été, before {passage.upper()}! after."), (2, "clean"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = find_passages(documents, benchmark).withColumn("text", without_passages(F.col("text"), F.col("hit_cuts")))
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == {1: "Été, before ! after.", 2: "clean", 3: None}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hit_items) for r in find_passages(documents, benchmark).collect()] == [(2, [])]
    assert find_passages(documents.limit(0), benchmark).count() == 0
