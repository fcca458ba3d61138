"""Links between embeddings of high cosine, by tiled comparison in principal-component order.

Vectors are scaled to length 1 and turned to their principal axes, so that the
first dimensions carry most of every dot product. By the Cauchy-Schwarz
inequality, what the remaining dimensions can add is at most the product of
the two vectors' remaining lengths. That product rides along as one more
dimension, so a single matrix product of a tile's first dimensions bounds all
its cosines from above; only pairs that can still reach the threshold go on to
the next dimensions. Tiles hold a range of the first coordinate, and tiles
whose ranges lie too far apart are never compared.

Equal vectors are compared once. A tile returns one row per vector (its links
counted and the smallest vector it hangs together with), never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, hashed_sample
from salesmart.operators.components import connected_components
from salesmart.session import shared_dir

TILE = 8192
BLOCK = 1024
SLACK = 1e-9
RANGES = 256


def _units(embedding: pa.Array) -> list[pa.Array]:
    """Each vector at length 1 as bytes of doubles; null for those that link with nothing."""
    out: list[bytes | None] = []
    for v in embedding:
        x = np.array(v.values.to_numpy(zero_copy_only=False), float) if v.is_valid else np.zeros(0)
        top = np.abs(x).max() if len(x) else 0.0
        if not np.isfinite(top) or not top:
            out.append(None)
            continue
        x = x / top  # keeps the squares of very large and very small numbers in range
        out.append((x / np.sqrt(x @ x) + 0.0).tobytes())
    return [pa.array(out, pa.binary())]


def principal_axes(units: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, by falling second moment."""
    _, axes = np.linalg.eigh(units.T @ units)
    return np.ascontiguousarray(axes[:, ::-1])


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs with a dot product of at least ``threshold``, leading dimensions first."""
    width = x.shape[1]
    done = min(16, width)
    rest = [np.sqrt((z[:, done:] ** 2).sum(1)) for z in (x, y)]
    bound = np.column_stack([x[:, :done], rest[0]]) @ np.column_stack([y[:, :done], rest[1]]).T
    i, j = np.nonzero(bound >= threshold - SLACK)
    if len(i) > bound.size // 20:  # most of a dense tile has to be finished anyway
        return np.nonzero(x @ y.T >= threshold)
    dots = (x[i, :done] * y[j, :done]).sum(1)
    while done < width:
        step = slice(done, min(2 * done, width))
        dots += (x[i, step] * y[j, step]).sum(1)
        done = step.stop
        left = np.sqrt((x[i, done:] ** 2).sum(1) * (y[j, done:] ** 2).sum(1))
        going = dots + left >= (threshold - SLACK if done < width else threshold)
        i, j, dots = i[going], j[going], dots[going]
    return i, j


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest member's place) after linking a[k] with b[k]."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def _compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links and the smallest connected id of each vector of one pair of tiles (or of a tile with itself)."""
    tile = tile.sort_values("id", ignore_index=True)
    x = np.frombuffer(b"".join(tile["coordinates"]), float).reshape(len(tile), -1)
    copies, label, links = tile["copies"].to_numpy(), np.arange(len(tile)), np.zeros(len(tile), np.int64)
    same = bool((tile["low"] == tile["high"]).all())
    sides = [np.arange(len(tile))] * 2 if same else [np.flatnonzero(tile["tile"] == tile[c]) for c in ("low", "high")]
    for p in range(0, len(sides[0]), BLOCK):
        for q in range(p if same else 0, len(sides[1]), BLOCK):
            a, b = sides[0][p : p + BLOCK], sides[1][q : q + BLOCK]
            i, j = linked_pairs(x[a], x[b], threshold)
            i, j = a[i], b[j]
            if same and p == q:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            label = _join(label, i, j)
    ids = tile["id"].to_numpy()
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[label[found]]})


def find_links(embeddings: DataFrame, threshold: float = 0.9, sample: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    n_links counts the other vectors with a cosine of at least ``threshold``;
    component_id is the smallest vec_id that links lead to. A vector that is
    null, empty or all zero, or has a null or non-finite component, links with
    nothing, nor do vectors of different length. The axes and tile ranges come
    from about ``sample`` vectors; they affect the speed alone.
    """
    shared_dir(embeddings.sparkSession)
    units = add_columns(embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), [F.col("embedding")], "unit binary", _units)
    units = units.select("vec_id", "unit").checkpoint(eager=True)
    known = units.filter("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)

    total = known.count()
    by_width: dict[int, list[bytes]] = {}
    for row in hashed_sample(known, "id", sample, total).select("unit").collect():
        by_width.setdefault(len(row.unit) // 8, []).append(bytes(row.unit))
    ranges = max(1, min(RANGES, -(-total // TILE)))
    salts = max(1, -(-total // (TILE * ranges)))
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    models = {}
    for width, rows in by_width.items():
        x = np.frombuffer(b"".join(rows), float).reshape(-1, width)
        axes = principal_axes(x)
        cuts = np.quantile(x @ axes[:, 0], np.arange(1, ranges) / ranges)
        lows, highs = np.concatenate([[-np.inf], cuts]), np.concatenate([cuts, [np.inf]])
        models[width] = axes, cuts, np.searchsorted(highs, lows - reach), np.searchsorted(lows, highs + reach, "right") - 1
    shared = embeddings.sparkSession.sparkContext.broadcast(models)

    def place(unit: pa.Array, ids: pa.Array) -> list[pa.Array]:
        out = []
        for value, key in zip(unit.to_pylist(), ids.to_pylist(), strict=True):
            x = np.frombuffer(value, float)
            axes, cuts, first, last = shared.value.get(len(x)) or (np.eye(len(x)), np.zeros(0), np.zeros(1, int), np.zeros(1, int))
            turned = x @ axes
            at = int(np.searchsorted(cuts, turned[0], "right"))
            out.append((len(x), turned.tobytes(), at * salts + hash(key) % salts, int(first[at]) * salts, int(last[at]) * salts + salts - 1))
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        return [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int32()), strict=True)]

    placed = add_columns(known, [F.col("unit"), F.col("id")], "width int, coordinates binary, tile int, first int, last int", place)
    pairs = placed.select("id", "copies", "width", "coordinates", "tile", F.explode(F.sequence("first", "last")).alias("other")).select(
        "id", "copies", "width", "coordinates", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    found = pairs.groupBy("width", "low", "high").applyInPandas(lambda tile: _compare(tile, threshold), "id long, links long, root long").checkpoint(eager=True)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    classes = known.join(links, "id", "left").join(groups, "id", "left")
    classes = classes.select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return units.join(classes, "unit", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
