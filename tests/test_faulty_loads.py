"""Loads with values that don't fit, odd dates, stops and new master data; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from salesmart.operators.bounds import facts_out_of_bounds
from salesmart.operators.quality import ValidationError
from salesmart.plans import etl
from salesmart.plans.star import build_dimensions, classify
from salesmart.sources import warehouse as wh
from tests import handmade
from tests.handmade import raw_row

LARGE = [
    raw_row("2024-01-05", 1, 1, 1, 3e9, 0.0),
    raw_row("2024-01-05", 1, 1, 1, float("inf"), 0.0),
    raw_row("2024-01-05", 1, 4, 1, 2e9, 50.0),
    raw_row("2024-01-05", 1, 1, 1, 1.0, 0.0, ref="é" * 51),
]
PRODUCTS = [*handmade.PRODUCTS, (4, dt.datetime(2022, 1, 1), "PRD-4", "Safe", "Home", None, "Brand", D("1.00"), D("999.00"), True)]


def test_values_that_do_not_fit_are_listed_and_stop_nothing(spark, tmp_path):
    inputs = handmade.inputs(spark, raw=[*handmade.WORKED_ROWS, *LARGE], products=PRODUCTS)
    listed = facts_out_of_bounds(classify(inputs.raw, build_dimensions(spark, inputs))).collect()
    assert sorted((r.quantity, r.column_name) for r in listed) == [
        (1.0, "transaction_ref"), (2e9, "gross_profit"), (2e9, "gross_revenue"), (3e9, "quantity"), (float("inf"), "quantity")
    ]
    assert etl.run_etl(spark, inputs, str(tmp_path)).audit["fact_rows"] == 9
    assert wh.read_facts(spark, str(tmp_path)).count() == 9


def test_strict_load_writes_no_table(spark, tmp_path):
    for raw in (handmade.WORKED_ROWS, [*handmade.WORKED_ROWS[:5], LARGE[0]]):
        with pytest.raises(ValidationError):
            etl.run_etl(spark, handmade.inputs(spark, raw=raw), str(tmp_path), strict=True)
    assert os.listdir(tmp_path) == []


def test_date_followed_by_a_line_end_is_invalid(spark, tmp_path):
    inputs = handmade.inputs(spark, raw=[raw_row("2024-01-05\n", 1, 1, 1, 1.0, 0.0), raw_row(" 2024-01-05 ", 1, 1, 1, 1.0, 0.0)])
    audit = etl.run_etl(spark, inputs, str(tmp_path)).audit
    assert (audit["bad_date"], audit["fact_rows"]) == (1, 1)
