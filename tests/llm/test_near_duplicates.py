from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from salesmart.llm.near_duplicates import SLOTS, _alike, _shingle_sets, find_duplicates, signatures


def _shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def _texts():
    """Made-up texts: copies, lightly and heavily edited copies of a few bases, chains of edits, odd rows."""
    rng = random.Random(11)
    texts = [None, "", "...", "short text", "Short, TEXT!", "short texts"]
    for _ in range(6):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([60, 150, 400]))]
        texts += [" ".join(_edited(rng, base, k)) for k in [0, 0, 1, 1, 2, 2, 3, 5, 8, 12, 20, 40]]
        step = base
        for _ in range(6):
            step = _edited(rng, step, max(1, len(base) // 60))
            texts.append(" ".join(step))
    return texts


def test_groups_match_brute_force(spark):
    texts = _texts()
    sets = [_shingles(t.replace(",", "").replace("!", "") if t and t != "..." else None) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    got = find_duplicates(spark.createDataFrame(rows, "doc_id long, text string, band int, content string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: root(i) for i in range(len(texts))} and len(got) == len(texts)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_near_copies_that_repeat_lines(spark):
    """Made-up pages: of each pair, one has another ending and the other repeats its first line 50 times."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        texts += [" ".join(base[:360] + [f"x{w}" for w in base[360:]]), " ".join(base[:40] * 50 + base[40:])]
    sets = [_shingles(t) for t in texts]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.85 for a, b in zip(sets[::2], sets[1::2], strict=True))
    got = find_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    hits = []
    for _ in range(60):
        shared, own, other = rng.integers(1, 2**63, 60, np.uint64), rng.integers(1, 2**63, 20, np.uint64), rng.integers(1, 2**63, 20, np.uint64)
        x, y = (signatures(h, np.zeros(80, int), np.ones(80), 1)[0] for h in (np.append(shared, own), np.append(shared, other)))
        hits.append((x == y).mean())
    assert abs(np.mean(hits) - 0.6) < 4 * (0.24 / 60 / SLOTS) ** 0.5


def test_outlines_never_rule_out_a_near_copy(spark):
    """Made-up texts from a few words to thousands, each beside copies with more and more changed words."""
    rng = random.Random(8)
    pairs = []
    for size in [6, 30, 200, 1500, 6000] * 4:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        pairs += [(" ".join(base), " ".join(_edited(rng, base, changes))) for changes in (0, 1, size // 60, size // 45, size // 2)]
    left, right = (_shingle_sets(pa.array(side))[1].to_pylist() for side in zip(*pairs, strict=True))
    frame = spark.createDataFrame(list(zip(range(len(pairs)), left, right, strict=True)), "i int, a array<long>, b array<long>")
    passed = {r.i for r in frame.filter(_alike("a", "b", 0.8)).collect()}
    sets = [(_shingles(a), _shingles(b)) for a, b in pairs]
    near = {i for i, (a, b) in enumerate(sets) if len(a & b) / len(a | b) >= 0.8}
    assert near <= passed and len(near) > 50
    assert len(passed) < len(pairs)


def test_empty_table(spark):
    assert find_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
