"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor and a row with its label (a positive), hard negatives are rows
with another label that score nearly as high. Scores are inner products of
integer vectors, so they and their ties are exact.

Every tile of rows has one list per dimension, sorted by that component. An
anchor reads all lists from the end where they add most to its score, the top
for positive components and the bottom for negative ones, and scores each row
that it meets for the first time. No row further down can score more than the
threshold, the sum of the anchor's products with the components reached. The
anchor is done once that falls strictly below the last score it still needs;
rows found in earlier tiles of a task make that score high from the start.

Anchors are taken in groups of bounded size, each compared with all rows in
place: rows are never shuffled, only what each task found best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import let_workers_import, new_run_dir

#: Bytes of the anchor vectors that are compared with all rows at once.
GROUP_BYTES = 8 << 20
_FOUND = "anchor int, range int, id long, score long"


class Tile(NamedTuple):
    """Rows of one vector length; column d of order lists them by component d, ascending."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray


class Range:
    """The best rows with a score from low to high: pairs (-score, id), best first."""

    def __init__(self, low: float, high: float, size: int):
        self.low, self.high, self.size = low, high, size
        self.best: list[tuple[int, int]] = []

    def needs(self) -> float:
        """The lowest score that could still change the result."""
        return -self.best[-1][0] if len(self.best) == self.size else self.low if self.low <= self.high else np.inf

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.needs()) & (scores <= self.high))
        if len(fits) > self.size:  # all that tie with the last place stay until the ids decide
            fits = fits[scores[fits] >= -np.partition(-scores[fits], self.size - 1)[self.size - 1]]
        if len(fits):
            self.best = sorted([*self.best, *((-int(s), int(i)) for s, i in zip(scores[fits], ids[fits], strict=True))])[: self.size]


class Anchor(NamedTuple):
    number: int
    id: int
    label: int
    vector: np.ndarray
    ranges: list[Range]


def read_tiles(batch: pa.RecordBatch, scale: int) -> Iterator[Tile]:
    """Tiles of a batch (id, label, vector), without rows that have a null or non-finite component."""
    ids, labels, vectors = batch.columns
    starts, widths = vectors.offsets.to_numpy()[:-1], np.diff(vectors.offsets.to_numpy())
    flat = vectors.values.to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        x = np.floor(flat[starts[rows][:, None] + np.arange(width)] * scale)
        good = np.isfinite(x).all(1)
        rows, x = rows[good], x[good]
        if len(rows):
            yield Tile(ids.to_numpy()[rows], labels.to_numpy()[rows], x, np.argsort(x, axis=0))


def search(tile: Tile, anchor: Anchor, same_label: bool) -> None:
    """Offer the anchor's ranges all rows of the tile that can enter them."""
    n, a = len(tile.ids), anchor.vector
    up, down = np.flatnonzero(a > 0), np.flatnonzero(a < 0)
    exact = float(np.abs(tile.vectors).max() * np.abs(a).sum()) < 2**53
    seen = np.zeros(n, bool)
    depth, step = 0, 1
    while True:
        reached = a[up] @ tile.vectors[tile.order[n - 1 - depth, up], up] + a[down] @ tile.vectors[tile.order[depth, down], down]
        # sums of doubles are exact below 2**53; beyond, a margin covers their rounding
        if (reached if exact else reached + abs(reached) * 1e-9 + 1) < min(r.needs() for r in anchor.ranges):
            return
        stop = min(n, depth + step)
        met = np.zeros(n, bool)
        met[tile.order[n - stop : n - depth, up]] = True
        met[tile.order[depth:stop, down]] = True
        if not len(up) + len(down):
            met[:] = True
        rows = np.flatnonzero(met & ~seen & ((tile.labels == anchor.label) == same_label))
        seen |= met
        if same_label:
            rows = rows[tile.ids[rows] != anchor.id]
        scores = tile.vectors[rows] @ a if exact else np.array([sum(int(p) * int(q) for p, q in zip(x, a, strict=True)) for x in tile.vectors[rows]], object)
        for r in anchor.ranges:
            r.offer(scores, tile.ids[rows])
        depth, step = stop, step * 2
        if depth == n or seen.all():
            return


def _best(rows: DataFrame, anchors: list[Anchor], same_label: bool, size: int, scale: int) -> DataFrame:
    """(anchor, range, id, score, rank) of the ``size`` best rows in each range of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        mine = shared.value
        for r in (r for a in mine for r in a.ranges):
            r.best = []  # a worker may run several tasks
        for batch in batches:
            for tile in read_tiles(batch, scale):
                for anchor in mine:
                    if len(anchor.vector) == tile.vectors.shape[1]:
                        search(tile, anchor, same_label)
        found = [(a.number, k, i, -s) for a in mine for k, r in enumerate(a.ranges) for s, i in r.best]
        if found:
            types = pa.int32(), pa.int32(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["anchor", "range", "id", "score"])

    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``embeddings`` has vec_id, embedding and label. Each component x counts as
    floor(scale * x). An anchor's positives are the ``positives`` other ids of
    its label with the highest scores. For each, the result has the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``least`` percent of it: (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score). Ties go to the smaller
    id. Rows with a null id, label, vector or component, a non-finite
    component or an empty vector take no part; vectors of different length
    aren't compared. A repeated anchor counts once, other repeated rows each
    time. Scores have to fit in 64 bits.
    """
    spark = embeddings.sparkSession
    let_workers_import(spark)
    folder = new_run_dir(spark, "negatives")
    known = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    columns = [F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector")]
    rows, chosen = known.select(*columns), known.filter(is_anchor).select(*columns).distinct()
    size = chosen.agg(F.sum(F.size("vector") * 8)).first()[0] or 0
    groups = -(-size // GROUP_BYTES)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for group in range(groups):
        part = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        tiles = [t for batch in part.combine_chunks().to_batches() for t in read_tiles(batch, scale)]
        queries = [q for t in tiles for q in zip(t.ids.tolist(), t.labels.tolist(), t.vectors, strict=True)]
        anchors = [Anchor(k, *q, [Range(-np.inf, np.inf, positives)]) for k, q in enumerate(queries)]
        pairs = _best(rows, anchors, True, positives, scale).select("anchor", "id", "score").collect()
        near: dict[int, list[tuple[int, int]]] = {}
        for p in pairs:
            near.setdefault(p.anchor, []).append((p.id, p.score))
        anchors = [Anchor(k, *queries[k], [Range(-(-least * s // 100), s, negatives) for _, s in near[k]]) for k in sorted(near)]
        named = [(k, i, queries[k][0], p, s) for k in near for i, (p, s) in enumerate(near[k])]
        names = spark.createDataFrame(named, "anchor int, range int, anchor_id long, positive_id long, positive_score long")
        found = _best(rows, anchors, False, negatives, scale).join(names, ["anchor", "range"])
        found = found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.write.parquet(f"{folder}/{group}")
    return spark.read.schema(schema).parquet(*[f"{folder}/{g}" for g in range(groups)]) if groups else spark.createDataFrame([], schema)
