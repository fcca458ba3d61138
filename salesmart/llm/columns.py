"""Columns computed from Arrow batches, and rows held out from training."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import let_workers_import

#: Most bytes that Spark hands to a Python worker at once, where the session hasn't set its own limit.
BATCH_BYTES = 16 << 20
_LIMIT, _SPARKS_OWN = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def add_columns(frame: DataFrame, inputs: list[Column], added: str, compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """``frame`` with the columns of the DDL string ``added``, computed by Arrow batches from ``inputs``.

    As with ``withColumns``, an existing column of an added name is replaced.
    Batches of long texts are kept small by a setting of the session.
    """
    let_workers_import(frame.sparkSession)
    if frame.sparkSession.conf.get(_LIMIT) == _SPARKS_OWN:
        frame.sparkSession.conf.set(_LIMIT, BATCH_BYTES)
    fields = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in fields}
    kept = [f for f in frame.schema if f.name.lower() not in names]
    source = frame.select(*[F.col(f"`{f.name}`") for f in kept], *[c.alias(f"_input_{i}") for i, c in enumerate(inputs)])
    all_names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches):
        for batch in batches:
            new = compute(*batch.columns[len(kept) :])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=all_names)

    return source.mapInArrow(run, T.StructType([*kept, *fields]))


def held_out(key: Column) -> Column:
    """True for the fifth of all rows that no model learns from, by the CRC-32 of the key as text."""
    return F.crc32(key.cast("string")) % 5 == 0


def hashed_sample(frame: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their key; all of them if there are no more.

    Each task filters its own rows, so nothing is gathered to choose them.
    """
    total = frame.count() if total is None else total
    if total <= rows:
        return frame
    return frame.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
