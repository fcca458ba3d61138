"""Learned operators on made-up texts: accuracy on rows held out from training, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import language, mixing, quality
from salesmart.llm.columns import held_out
from salesmart.llm.text import slices

SYLLABLES = {"aa": "ba do ki lu ne".split(), "bb": "xe ro tja mi ø".split(), "cc": "qua zim pel or us".split()}


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(9)
    rows = [(i, _text(rng, lang), lang, "clash") for i, lang in enumerate(rng.choices(list(SYLLABLES), [6, 2, 1], k=240))]
    rows += [(900, None, "aa", ""), (901, "", None, ""), (902, "12 34 😀!", "bb", ""), (903, _text(rng, "bb", 40_000), None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").cache()


def test_language_of_held_out_texts(documents):
    got = {r.doc_id: r for r in language.identify(documents, language.train(documents)).withColumn("held_out", held_out(F.col("doc_id"))).collect()}
    assert len(got) == documents.count()
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and got[903].lang_pred == "bb"
    assert all(r.lang_pred == r.lang for r in got.values() if r.held_out and r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_phrases_match_a_plain_parse():
    """A phrase is the longest substring of the labelled text, and ends with any letter that text lacks."""
    rng = random.Random(1)
    reference, text = _text(rng, "aa", 200), _text(rng, "bb", 90).replace("ø", "y") + _text(rng, "aa", 250) + " "
    model = language.build({"aa": [reference + " "]})
    (part,) = slices(pa.array([text]))
    phrases = 0
    for lo in range(0, len(text), language.PIECE):
        piece, start = text[lo : lo + language.PIECE], 0
        phrases += 1  # the one still open at the end
        for at in range(len(piece)):
            if piece[start : at + 1] not in reference + " ":
                phrases, start = phrases + 1, at + (piece[at] not in reference)
    assert int(language.phrase_counts(model, part)[0][0, 0]) == phrases


def test_nothing_to_learn_from(documents):
    unknown = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(unknown, language.train(unknown)).collect()} == {"und"}
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r.score for r in quality.score(documents, quality.train(documents, labels)).collect()} == {0.5}


def test_quality_of_held_out_texts(documents, spark):
    rng = random.Random(2)
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in _text(rng, "aa").split()), None, "") for i in range(80)]
    every = documents.unionByName(spark.createDataFrame(junk, documents.schema))
    labels = every.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    labels = labels.unionByName(labels.limit(3))
    got = [r for r in quality.score(every, quality.train(every, labels)).withColumn("held_out", held_out(F.col("doc_id"))).collect()]
    assert len(got) == every.count() and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == (r.doc_id < 1000) for r in got if r.held_out and not 900 <= r.doc_id < 1000]) > 0.95


def test_pairwise_terms_match_the_sum_over_pairs():
    rng = np.random.default_rng(4)
    x, w, v = rng.normal(size=(3, 7)), rng.normal(size=7), rng.normal(size=(7, 2))
    raw = [0.3 + row @ w + sum(v[i] @ v[j] * row[i] * row[j] for i in range(7) for j in range(i)) for row in x]
    model = quality.QualityModel(np.zeros(7), np.ones(7), 0.3, w, v)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-np.array(raw))))


def test_rates_meet_the_targets(documents):
    model = mixing.train(documents.select("doc_id", "text", F.col("lang").alias("domain")))
    members = mixing.memberships(documents, model).filter("doc_id < 900")
    targets = np.array([0.2, 0.5, 0.3])
    fitted = mixing.fit_rates(members, targets).toPandas()
    totals = (fitted.rate * fitted.n_words).to_numpy() @ np.stack(fitted.domain_shares)
    assert np.allclose(totals / totals.sum(), targets, atol=0.01) and (fitted.rate >= 0).all()
    kept = mixing.fit_rates(members, targets, least=1.0)
    assert kept.agg(F.min("rate")).first()[0] >= 1
    drawn = mixing.draw(kept, F.col("doc_id")).groupBy("doc_id").count().collect()
    assert len(drawn) == len(fitted)


def test_rates_of_overlapping_domains(spark):
    """Made-up shares: documents of either domain are 60 % its own, so the fit moves slowly; rates equal a plain solver's totals."""
    rows = [(i, [0.6, 0.4] if i % 10 else [0.4, 0.6], 10 + i % 7) for i in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, domain_shares array<double>, n_words long")
    fitted = mixing.fit_rates(members, np.array([0.45, 0.55])).toPandas()
    totals = (fitted.rate * fitted.n_words).to_numpy() @ np.stack(fitted.domain_shares)
    assert np.allclose(totals / totals.sum(), [0.45, 0.55], atol=0.002) and (fitted.rate >= 0).all()
    shares = np.array([[0.6, 0.4], [0.4, 0.6]])
    tokens = np.array([sum(n for _, s, n in rows if s == x.tolist()) for x in shares])
    uses = np.linalg.solve(shares.T, np.array([0.45, 0.55]) * tokens.sum()) / tokens
    assert all(fitted.rate[k] == pytest.approx(uses[0 if rows[k][1][0] == 0.6 else 1], rel=0.05) for k in (0, 1))


def test_no_domains(documents):
    for frame in (documents.limit(0), documents):
        model = mixing.train(frame.select("doc_id", "text", F.lit(None).cast("string").alias("domain")))
        got = mixing.fit_rates(mixing.memberships(frame, model)).collect()
        assert len(got) == frame.count() and all(r.rate == 1 and r.domain_shares == [] for r in got)
