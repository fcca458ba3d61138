"""Runs a DuckDB statement over the input tables of a folder and compares row multisets."""

from __future__ import annotations

import math

import duckdb

TABLES = ["raw_sale_rows", "store_master", "rep_master", "product_master", "product_targets", "holiday_dates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def run(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list]:
    res = con.execute(sql)
    return [d[0] for d in res.description], multiset(res.fetchall())
