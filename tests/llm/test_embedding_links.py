from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm import embedding_links
from salesmart.llm.embedding_links import find_links


def _vectors():
    rng = np.random.default_rng(8)
    rows: list = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24, [1e30] * 24]
    for _ in range(25):
        centre = rng.normal(size=24)
        for spread in (0, 0, 0.1, 0.25, 0.35, 0.45, 0.5):
            rows.append([float(v) for v in centre + rng.normal(size=24) * spread])
    return rows


@pytest.mark.parametrize("tile", [8192, 20])
def test_links_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    rows = _vectors()
    usable = {i: np.array(v, float) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    usable = {i: v / np.abs(v).max() for i, v in usable.items()}
    linked = {i: {j for j, w in usable.items() if j != i and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.9} for i, v in usable.items()}
    smallest = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, others in linked.items():
            smallest[i] = min([smallest[i], *(smallest[j] for j in others)])
    data = [(i, v, 0, "clash") for i, v in enumerate(rows)]
    got = find_links(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, unit string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(linked.get(i, ())), smallest[i], smallest[i] == i) for i in range(len(rows))
    }


def test_empty_table(spark):
    assert find_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
