from __future__ import annotations

import numpy as np

import corpus_pipeline
from salesmart.llm.mixing import smoothed_targets
from salesmart.llm.packing import unpack
from salesmart.llm.queries import document_rates, vocabulary
from salesmart.llm.token_counts import count_tokens

PASSAGE = " ".join(f"question{i}" for i in range(14))


def _documents():
    """Made-up documents in two invented languages, with copies, a benchmark passage and odd rows."""
    rng = np.random.default_rng(3)
    say = lambda stems, n: " ".join("".join(rng.choice(stems, 3)) for _ in range(n))
    texts = [(say(["ba", "do", "ki", "lu"], 80), "aa") for _ in range(30)] + [(say(["xe", "ro", "tja", "mi"], 80), "bb") for _ in range(5)]
    texts += [(texts[0][0], "aa"), (texts[1][0] + " more", None), (f"{texts[2][0][:90]} {PASSAGE} {texts[3][0][:90]}", "aa"), (PASSAGE, "aa"), (None, "aa"), ("", None), ("12 34 ...", "aa")]
    return [(i, t, lang, "s", len(t or ""), 0.5, "clash") for i, (t, lang) in enumerate(texts)]


def test_stages(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, hit_spans string"
    spark.createDataFrame(_documents(), schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = documents.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == columns
        documents = documents.checkpoint()
        kept.append(documents.toPandas())
    assert set(kept[0].doc_id) == set(range(39))
    assert set(kept[1].doc_id) == set(range(39)) - {35, 36}
    assert set(kept[2].doc_id) == set(range(39)) - {35, 36, 38}
    cut = kept[2].set_index("doc_id").loc[37]
    assert "question" not in cut.text and cut.n_chars == len(cut.text)
    assert set(kept[3].doc_id) == set(kept[2].doc_id) and (kept[3].lang == "bb").sum() > 5
    packed = corpus_pipeline.pack_tokens(spark, documents, str(tmp_path))
    assert set(unpack(packed).toPandas().doc_id) == set(kept[3].doc_id)


def test_only_copies_are_dropped(spark):
    """Made-up rows that share an id, lack one, or repeat exactly."""
    rng = np.random.default_rng(5)
    a, b, c, d, e = (" ".join(f"w{x}" for x in rng.integers(10**6, size=60)) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d + " more"), (None, e), (5, e), (6, "few words"), (6, None), (6, None)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(r.text for r in kept if r.text and r.doc_id) == sorted([a, b, c, e, "few words"])
    assert len(kept) == 7 and sum(r.doc_id is None for r in kept) == 1 and (1, a, "x") in kept


def test_language_stage_rejects_what_no_language_fits(spark, tmp_path):
    """Made-up texts in two invented languages, and one in letters that neither has."""
    rng = np.random.default_rng(3)
    say = lambda stems, n: " ".join("".join(rng.choice(stems, 3)) for _ in range(n))
    rows = [(i, say(["ba", "do", "ki", "lu"], 80), "aa") for i in range(30)] + [(i, say(["xe", "ro", "tja", "mi"], 80), "bb") for i in range(30, 60)]
    rows += [(60, "Погода сегодня хорошая, и мы идём гулять в парк у реки. " * 3, None), (61, say(["xe", "ro"], 40), None), (62, "да", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    found = {r.doc_id: r.lang for r in kept}
    assert set(found) == set(range(63)) - {60} and found[61] == "bb"


def test_rates_follow_tokens_not_words(spark, tmp_path):
    """Made-up texts; whole sentences of the second language have no space and count as one word."""
    rng = np.random.default_rng(4)
    pools = {"aa": ["river", "stone", "green", "letter", "window"], "zz": ["今天天气很好我们去公园散步。", "他昨天买了一本新书给妹妹。", "这家饭店的菜又便宜又好吃。"]}
    rows = [(i, " ".join(rng.choice(pools[lang], 60)), lang) for i, lang in enumerate(["aa"] * 40 + ["zz"] * 10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    counts = count_tokens(documents, vocabulary(corpus_pipeline.VOCABULARY)).select("doc_id", "n_tokens").toPandas().set_index("doc_id").n_tokens
    rated = document_rates(spark, str(tmp_path)).toPandas().set_index("doc_id")
    shares = np.stack(rated.domain_shares)
    tokens = counts.loc[rated.index].to_numpy()
    totals = (rated.rate.to_numpy() * tokens) @ shares
    assert np.allclose(totals / totals.sum(), smoothed_targets(tokens @ shares), atol=0.002)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
