"""Toxic texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import toxicity
from salesmart.llm.columns import held_out
from salesmart.llm.text import slices


def _totals(*texts):
    """Summed clause scores with the word lists alone."""
    keys = toxicity._seeds()
    matcher = toxicity.Matcher(list(keys))
    return np.concatenate([toxicity.clause_scores(part, matcher, list(keys.values()))[0] for part in slices(pa.array([t.lower() for t in texts]))]).tolist()


@pytest.mark.parametrize(
    "text, total",
    [
        ("The weather was nice, nobody was hurt.", 0.0),
        ("What an idiot", 1.0),
        ("You are an idiot. It rained", 1.5),
        ("Idiots like you", 1.5),
        ("She is not an idiot", 0.1),
        ("This is not so. Idiot!", 1.0),
        ("He called her an idiot", 0.25),
        ("He called. An idiot", 1.0),
        ("I will kill you", 2.0),
        ("I will never kill you", 0.0),
        ("Plants that kill all the weeds in your garden", 0.0),
        ("They came very late and then some idiot left", 1.0),
        ("idiot moron\nscum", 3.0),
        ("", 0.0),
    ],
)
def test_clauses(text, total):
    assert _totals(text, "x " + text) == pytest.approx([total, total])


def test_composed_machine_equals_one_after_the_other():
    rng = random.Random(1)
    for _ in range(200):
        marks = rng.choices(toxicity.MARKS, k=12)
        passed = "".join(marks)
        for rules in (toxicity.NEGATIONS, toxicity.REPORTS, toxicity.AIMS):
            state, out = 0, ""
            for mark in passed:
                state, more = rules.get((state, mark), (state, mark))
                out += more
            passed = out
        state, total = 0, 0.0
        for mark in marks:
            state, more = toxicity.GRAMMAR[state, mark]
            total += more
        assert total == pytest.approx(sum(toxicity.WEIGHTS[x] for x in passed))


def test_matcher_finds_all_beginnings():
    keys = [b"ab", b"abc", b"ab\0", "é".encode(), b"b"]
    text = "ab abc abcd xab é b"
    (part,) = slices(pa.array([text]))
    found = toxicity.words(part)
    word, key = toxicity.Matcher(keys).find(part.data, found.starts, found.ends)
    expected = [(i, k) for i, w in enumerate(text.split()) for k, x in enumerate(keys) if (w.encode() + b"\0").startswith(x)]
    assert sorted(zip(word.tolist(), key.tolist(), strict=True)) == expected


def _documents(spark):
    rng = random.Random(3)
    say = lambda stems, n: ["".join(rng.choices(stems, k=rng.randrange(1, 4))) for _ in range(n)]
    rows = []
    for i in range(700):
        toxic, lang = i % 4 == 0, i % 3
        stems = (["ba", "do", "ki", "lu", "ne"], ["xe", "ro", "tja", "mi", "ø"], ["qua", "zim", "pel"])[lang]
        words = say(stems, rng.randrange(20, 200))
        for _ in range(1 + len(words) // 30 if toxic else 0):  # the third language has insults of its own
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "Scum", "moron"]) if lang < 2 else "grumf" + rng.choice(["", *stems]))
        rows.append((i, " ".join(words), int(toxic), "clash"))
    rows += [(1000, None, 0, ""), (1001, "", 0, ""), (1002, "12 😀", None, ""), (1003, " ".join(say(["ba", "do"], 60_000)) + " idiot", None, ""), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_texts(spark):
    documents = _documents(spark)
    model = toxicity.train(documents, documents.select("doc_id", "toxic"))
    assert any(k.startswith(b"grum") for k in model.keys)
    got = toxicity.score(documents, model).withColumn("held_out", held_out(F.col("doc_id"))).collect()
    assert len(got) == documents.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.predicted for r in got if r.doc_id >= 1000} == {0}
    assert np.mean([r.predicted == r.toxic for r in got if r.held_out and r.doc_id < 1000]) > 0.97


def test_without_labels_or_documents(spark):
    documents = _documents(spark)
    none = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    got = toxicity.score(documents, toxicity.train(documents, none)).filter("doc_id % 3 < 2 and doc_id < 700").collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.95
    assert toxicity.score(documents.limit(0), toxicity.train(documents.limit(0), none)).count() == 0
