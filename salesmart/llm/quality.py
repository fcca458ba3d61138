"""Text quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(letters, capitals, digits, marks, lines, repeated words) and by its size.
Every feature has a weight and a short vector; the product of two vectors is
the weight of the two features together. All pairs are scored in linear time,
since sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, hashed_sample, held_out
from salesmart.llm.text import Texts, slices, word_counts, words

BUCKETS = 1024
ROWS = 2048

_KINDS = np.full(256, 5, np.uint8)  # 0 lower case, 1 capital, 2 digit, 3 space, 4 line end, 5 mark, 6 other letter bytes
for _kind, _range in enumerate(((0x61, 0x7B), (0x41, 0x5B), (0x30, 0x3A), (0x20, 0x21), (0x0A, 0x0B))):
    _KINDS[slice(*_range)] = _kind
_KINDS[0x80:] = 6


class QualityModel(NamedTuple):
    """bias, weights and vectors over features that are centred and scaled."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good, for each row of features."""
        x = (features - self.centre) / self.scale
        pairs = ((x @ self.vectors) ** 2).sum(1) - (x**2) @ (self.vectors**2).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs / 2, -30, 30)))


def features(texts: Texts) -> np.ndarray:
    """One row per text: BUCKETS word shares (square roots), then structure and size."""
    found = words(texts)
    n = len(texts.offsets) - 1
    sizes, counts = np.diff(texts.offsets), np.diff(found.bounds)
    kinds = np.stack([np.diff(np.concatenate([[0], np.cumsum(_KINDS[texts.data] == k)])[texts.offsets]) for k in range(7)], 1)
    again = np.zeros(len(found.hashes) + 1, np.int64)
    again[1:-1] = np.cumsum(found.hashes[1:] == found.hashes[:-1])
    repeated = again[np.maximum(found.bounds[1:] - 1, found.bounds[:-1])] - again[found.bounds[:-1]]
    shares = word_counts(found, BUCKETS)
    filled = (shares > 0).sum(1)
    np.sqrt(shares / np.maximum(counts, 1)[:, None], out=shares)
    structure = np.column_stack([
        np.sqrt(kinds / np.maximum(sizes, 1)[:, None]),
        repeated / np.maximum(counts, 1),
        filled / np.maximum(np.minimum(counts, BUCKETS), 1),
        np.log1p(sizes),
        np.log1p(sizes / np.maximum(counts, 1)),
        np.log1p(counts / (kinds[:, 4] + 1)),
    ])
    return np.concatenate([shares, structure.reshape(n, -1)], 1).astype(np.float32)


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 600, seed: int = 7) -> QualityModel:
    """Minimise the log loss with a small penalty by Adam over random batches."""
    rng = np.random.default_rng(seed)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    scale[:BUCKETS] *= 8  # single words count less than the shape of the text
    z = (x - centre) / scale
    share = np.clip(y.mean(), 0.01, 0.99)
    w = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], rank))]
    m, v = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(z), min(len(z), 512))
        b, t = z[rows], y[rows]
        s = b @ w[2]
        raw = w[0] + b @ w[1] + ((s**2).sum(1) - (b**2) @ (w[2] ** 2).sum(1)) / 2
        g = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - t) / len(t)
        grads = [np.array([g.sum()]), b.T @ g + 1e-3 * w[1], b.T @ (g[:, None] * s) - ((b**2).T @ g)[:, None] * w[2] + 1e-3 * w[2]]
        for i, d in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * d
            v[i] = 0.999 * v[i] + 0.001 * d * d
            w[i] = w[i] - 0.01 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, float(w[0][0]), w[1].astype(np.float32), w[2].astype(np.float32))


def train(documents: DataFrame, labels: DataFrame, rows: int = 5000) -> QualityModel:
    """Learn from documents (doc_id, text) whose labels (doc_id, quality 0 or 1) are not held out.

    The sample is bounded: about ``rows`` labelled documents, chosen by hashed ids. Without any, the model scores every text 0.5.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = hashed_sample(known, "doc_id", rows)

    def compute(text):
        found = [features(part) for part in slices(text, rows=ROWS)]
        return [pa.array([row.tobytes() for part in found for row in part], pa.binary())]

    examples = add_columns(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), [F.col("text")], "features binary", compute)
    got = sorted((r.doc_id, r.quality, r.features) for r in examples.select("doc_id", "quality", "features").collect())
    if not got:
        width = BUCKETS + 12
        return QualityModel(np.zeros(width), np.ones(width), 0.0, np.zeros(width), np.zeros((width, 1)))
    return fit(np.frombuffer(b"".join(f for _, _, f in got), np.float32).reshape(len(got), -1), np.array([q for _, q, _ in got], np.float32))


def score(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with score (0 to 1, higher is better) and predicted (1 from ``threshold``); null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(text):
        scores = np.concatenate([np.zeros(0), *[shared.value.score(features(part)) for part in slices(text, rows=ROWS)]]).astype(float)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(documents, [F.col("text")], "score double, predicted int", compute)
