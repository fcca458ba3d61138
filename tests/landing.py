"""Lands raw export rows as files in a folder, one file per group of batches, in batch order."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart import model


def new_folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"salesmart-{prefix}-")


def arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("batch_id", pa.int64()),
            ("exported_at", pa.timestamp("us")),
            ("sale_date", pa.string()),
            ("store_id", pa.int64()),
            ("product_id", pa.int64()),
            ("rep_id", pa.int64()),
            ("quantity", pa.float64()),
            ("discount_pct", pa.float64()),
            ("ref_number", pa.string()),
        ]
    )


def batch_groups(table: pa.Table, groups: int) -> list[pa.Table]:
    """Splits rows into ``groups`` tables of consecutive batch ids."""
    ids = sorted(set(table.column("batch_id").to_pylist()))
    size = -(-len(ids) // groups)
    out = []
    for g in range(groups):
        chosen = set(ids[g * size : (g + 1) * size])
        if chosen:
            mask = pa.array([b in chosen for b in table.column("batch_id").to_pylist()])
            out.append(table.filter(mask))
    return out


def land(folder: str, parts: list[pa.Table], first_index: int = 0) -> None:
    """Writes each part as its own file with strictly increasing modification times."""
    base = 1_700_000_000
    for i, part in enumerate(parts, start=first_index):
        path = os.path.join(folder, f"export-{i:05d}.parquet")
        pq.write_table(part.select(model.RAW_SALES_SCHEMA.fieldNames()).cast(arrow_schema()), path)
        os.utime(path, (base + i, base + i))


def read_arrow(path: str) -> pa.Table:
    return pq.read_table(path).select(model.RAW_SALES_SCHEMA.fieldNames()).cast(arrow_schema())
