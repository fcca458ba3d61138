from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.text import shingles, slices, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbZ09 é漢😀.-\n", max_size=30), max_size=8), st.integers(1, 40))
def test_words_match_the_pattern_and_equal_words_share_hashes(texts, limit):
    seen: dict[str, int] = {}
    for part in slices(pa.array(texts, pa.string()), limit):
        found = words(part)
        for i, text in enumerate(texts[part.lo : part.hi]):
            lo, hi = found.bounds[i], found.bounds[i + 1]
            got = [part.data[a:b].tobytes().decode() for a, b in zip(found.starts[lo:hi], found.ends[lo:hi], strict=True)]
            assert [_lower(w) for w in got] == WORD.findall(_lower(text or ""))
            for w, h in zip(got, found.hashes[lo:hi], strict=True):
                assert seen.setdefault(_lower(w), h) == h
    assert len(set(seen.values())) == len(seen)


def test_words_longer_than_a_chunk_and_row_edges():
    long = "a" * 700_000
    (part,) = slices(pa.array([long, "b", long + " c", "", None]), 1 << 30)
    found = words(part)
    assert list(np.diff(found.bounds)) == [1, 1, 2, 0, 0]
    assert found.hashes[0] == found.hashes[2] != found.hashes[1]


def test_shingles_of_short_and_long_rows():
    (part,) = slices(pa.array(["a b c d e f", "a b c", "", "b c d e f", "a b c"]))
    hashes, bounds = shingles(words(part), 5)
    assert list(np.diff(bounds)) == [2, 1, 0, 1, 1]
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3
