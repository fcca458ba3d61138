from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"
NAN, INF = float("nan"), float("inf")


def _expected(rows, every, positives=5, negatives=5, least=80):
    """The same by scoring all pairs in Python's integers."""
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in sorted({(i, tuple(v), label) for i, v, label in good if i % every == 0}):
        scored = sorted((-sum(p * q for p, q in zip(v, w)), j, other) for j, w, other in good if len(w) == len(v))
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            fits = [x for x in scored if x[2] != label and least * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            out += [(i, j, k, n, -s, -t) for k, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


def _rows():
    """Made-up vectors: groups that overlap, small whole numbers that tie, and odd rows."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12)) / 3
    rows = [(i, (centres[i % 6] + rng.normal(size=12) / 8).tolist(), int(rng.integers(3)), "clash") for i in range(400)]
    rows += [(i, rng.integers(-1, 2, 3).astype(float).tolist(), i % 2, None) for i in range(400, 500)]
    rows += [(10, None, 1, None), (20, [1.0] * 12, None, None), (None, [1.0] * 12, 1, None), (30, [NAN] * 12, 1, None), (40, [INF, *[0.0] * 11], 1, None)]
    return [*rows, (50, [None, *[1.0] * 11], 2, None), (60, [], 1, None), (70, [0.0] * 12, 1, None), (80, [1e6 + 0.1] * 12, 0, None), (81, [1e6] * 12, 0, None), (82, [9.9e5] * 12, 1, None), *rows[:12]]


@pytest.mark.parametrize("group_bytes", [1 << 20, 1500])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", group_bytes)
    rows = _rows()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10)


def test_far_rows_are_not_scored():
    """One component decides: after a few rows of its list no other row can matter."""
    x = np.column_stack([np.arange(1000.0), np.ones(1000)])
    tile = hard_negatives.Tile(np.arange(1000), np.zeros(1000, int), x, np.argsort(x, axis=0))
    offered = []
    best = hard_negatives.Range(-np.inf, np.inf, 5)
    offer = best.offer
    best.offer = lambda scores, ids: (offered.extend(ids), offer(scores, ids))
    hard_negatives.search(tile, hard_negatives.Anchor(0, 5000, 0, np.array([7.0, 0.0]), [best]), True)
    assert [i for _, i in best.best] == [999, 998, 997, 996, 995] and len(offered) < 20


def test_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
    lonely = spark.createDataFrame([(0, [1.0], 1, None)], SCHEMA)
    assert hard_negatives.mine(lonely, F.lit(True)).count() == 0
