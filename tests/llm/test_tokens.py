from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.packing import best_fit, pack, unpack
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.vocabulary import Vocabulary, encoder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "one two  three", "x" * 5000, " lead", "trail ", "<s> </s> <unk>", "line\nbreak\t tab", "naïve 漢字 😀", "word " * 3000, "a"]


@pytest.fixture(scope="module")
def model():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet="abe st  ▁\n\té漢<>/\x00.1", max_size=25) | st.text(max_size=12))
def test_units_encode_like_whole_texts(model, text):
    encode = encoder(Vocabulary.read(MODEL))
    (got,) = encode.encode([text])
    assert np.frombuffer(got, encode.dtype).tolist() == model.encode(text)


def test_counts_and_packing_round_trip(spark, model):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    vocabulary = Vocabulary.read(MODEL)
    expected = {i: model.encode(t or "") for i, t, _ in rows}
    counts = count_tokens(documents, vocabulary, limit=1000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in counts} == {
        i: (len((TEXTS[i] or "").encode()), len(ids), len(ids) > 1000) for i, ids in expected.items()
    }
    packed = pack(documents, vocabulary, width=64, group_tokens=500).collect()
    assert len({(r.shard, r.row) for r in packed}) == len(packed)
    for r in packed:
        assert len(r.ids) == 128 and r.segment_ends[-1] == r.n_tokens <= 64
        assert r.position_resets == [0, *r.segment_ends[:-1]]
        assert not any(np.frombuffer(r.ids, "<u2")[r.n_tokens :])
    back = unpack(pack(documents, vocabulary, width=64, group_tokens=500)).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in back} == {i: ids for i, ids in expected.items() if ids}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_other_vocabularies_and_empty_tables(spark, name):
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    one = spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id long, text string")
    assert [r.n_tokens for r in count_tokens(one, vocabulary).orderBy("doc_id").collect()] == [2, 0]
    assert count_tokens(one.limit(0), vocabulary).count() == pack(one.limit(0), vocabulary).count() == 0


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_decreasing_matches_a_plain_search(lengths):
    rows = best_fit(np.array(lengths, np.int64), 20)
    assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= n]
        if fits:
            rooms[rooms.index(min(fits))] -= n
        else:
            rooms.append(20 - n)
    assert sorted(20 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)
