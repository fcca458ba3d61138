"""Small input tables built by the tests, with deliberate defects.

Everything here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salesmart import model
from salesmart.sources.inputs import SalesInputs

EXPORTED = dt.datetime(2024, 3, 1, 2, 0)


def raw_row(day, store, product, rep, qty, disc, ref="TXN-000000000001", batch=1, exported=EXPORTED):
    return (batch, exported, day, store, product, rep, qty, disc, ref)


# The eleven worked rows: five loadable, then null keys, bad and null quantity and an unknown product.
WORKED_ROWS = [
    raw_row("2023-11-15", 1, 1, 1, 11.0, 0.0),
    raw_row("2023-12-31", 1, 1, 1, 10.0, -5.0),
    raw_row("2024-02-29", 1, 2, 1, 5.0, 10.0),
    raw_row("2024-02-29", 3, 3, 1, 1.0, 75.0),
    raw_row("2024-02-10", 2, 2, 2, 15.0, 0.0),
    raw_row(None, 1, 1, 1, 1.0, 0.0),
    raw_row("2024-01-05", None, 1, 1, -1.0, 0.0),
    raw_row("2024-01-05", 1, None, 1, 1.0, 0.0),
    raw_row("2024-01-05", 1, 1, 1, 0.0, 0.0),
    raw_row("2024-01-05", 1, 1, 1, None, 0.0),
    raw_row("2024-01-05", 1, 99, 1, 1.0, 0.0),
]

STORES = [
    (1, "STR-1", "Harbour", "Harbour", "Coast", "North", "Flagship", None, None),
    (2, "STR-2", "Market", "Market", "Plains", "South", "Standard", None, True),
    (3, "STR-3", "Web", "N/A", "N/A", "Online", "Online", None, False),
]

REPS = [
    (1, "REP-1", "A", 1, None, Decimal("100.00"), None),
    (2, "REP-2", "B", 2, None, Decimal("0.00"), True),
]

PRODUCTS = [
    (1, dt.datetime(2022, 1, 1), "PRD-1", "Lamp", "Home", "Lighting", "Brand", Decimal("4.00"), Decimal("10.00"), True),
    (2, dt.datetime(2022, 1, 1), "PRD-2", "Mat", "Home", None, "Brand", Decimal("5.00"), Decimal("20.00"), True),
    (3, dt.datetime(2022, 1, 1), "PRD-3", "Pencil", "Office", "Writing", "Brand", Decimal("0.40"), Decimal("2.01"), None),
]

HOLIDAYS = [(dt.date(2023, 12, 25), "Christmas Day", None), (dt.date(2024, 2, 10), "Market Day", "South")]


def inputs(spark: SparkSession, raw=None, stores=None, reps=None, products=None, holidays=None) -> SalesInputs:
    return SalesInputs(
        raw=spark.createDataFrame(WORKED_ROWS if raw is None else raw, model.RAW_SALES_SCHEMA),
        store_master=spark.createDataFrame(STORES if stores is None else stores, model.STORE_MASTER_SCHEMA),
        rep_master=spark.createDataFrame(REPS if reps is None else reps, model.REP_MASTER_SCHEMA),
        product_master=spark.createDataFrame(PRODUCTS if products is None else products, model.PRODUCT_MASTER_SCHEMA),
        holiday_dates=spark.createDataFrame(HOLIDAYS if holidays is None else holidays, model.HOLIDAY_SCHEMA),
        product_targets=spark.createDataFrame([], model.PRODUCT_TARGETS_SCHEMA),
    )
