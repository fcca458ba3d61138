"""Exact rounding, calendar attributes and sale-day parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.functions.calendar import parse_sale_date
from salesmart.functions.money import ratio_half_up, safe_percent
from salesmart.operators.cleaning import clean_discount
from salesmart.plans.dimensions import build_dim_date


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame(
        [(D("2.01"), D("2")), (D("-2.01"), D("2")), (D("1"), D("3")), (D("2"), D("3")), (D("5"), D("0")), (None, D("1"))],
        "n decimal(24,2), d decimal(24,2)",
    )
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.33"), D("0.67"), None, None]


def test_percent_of_tiny_share(spark):
    df = spark.createDataFrame([(D("1.01"), D("601.01"))], "n decimal(24,2), d decimal(24,2)")
    assert df.select(safe_percent(F.col("n"), F.col("d"))).first()[0] == D("0.17")


def test_sale_day_parsing(spark):
    texts = [" 2024-02-29 ", "2024-02-29 13:01:02", "2023-02-30", "31/12/2023", "unknown", "", "   ", None, "2023-1-05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_sale_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29)] + [None] * 7


def test_only_plain_dates_of_ten_characters_skip_the_pattern(spark):
    loose = ["2024-2-3 5", "2024-02-3T", "2024-02-3\t", "20240-2-03", "+2024-2-03", "\t024-02-03", "2024-02-T3", "2024-2- 03", "2024/02/03", "2024-02-00"]
    df = spark.createDataFrame([(t,) for t in [*loose, "0001-01-01", "9999-12-31"]], "s string").select(parse_sale_date(F.col("s")).alias("d"))
    assert [r.d for r in df.collect()] == [None] * len(loose) + [dt.date(1, 1, 1), dt.date(9999, 12, 31)]


def test_whole_discounts_and_fractions_are_clamped_alike(spark):
    given = [10.0, 12.5, 0.125, -0.0, -3.0, 50.0, 50.5, 1e300, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(d,) for d in given], "d double").select(clean_discount(F.col("d")).alias("d"))
    assert [r.d for r in df.collect()] == [D("10.00"), D("12.50"), D("0.13"), D("0.00"), D("0.00"), D("50.00"), D("50.00"), D("50.00"), None, D("50.00"), None]
    assert "THEN cast(try_cast(d" in df._jdf.queryExecution().optimizedPlan().toString()


def test_calendar_edges(spark):
    cal = {r.full_date: r for r in build_dim_date(spark).collect()}
    assert len(cal) == 731
    d = cal[dt.date(2023, 1, 1)]
    assert (d.day_of_week, d.day_name, d.week_number, d.fiscal_year, d.is_weekend) == (7, "Sunday", 52, 2023, True)
    d = cal[dt.date(2024, 2, 29)]
    assert (d.day_of_week, d.day_name, d.week_number, d.quarter, d.date_id) == (4, "Thursday", 9, 1, 20240229)
    d = cal[dt.date(2024, 12, 30)]
    assert (d.day_of_week, d.day_name, d.week_number, d.fiscal_year, d.month_name) == (1, "Monday", 1, 2024, "December")


def test_calendar_start_after_end_is_empty(spark):
    assert build_dim_date(spark, start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 1)).count() == 0


def test_holidays_flag_only_nationwide_days(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "New Year", None), (dt.date(2024, 1, 1), "New Year", None), (dt.date(2024, 1, 2), "Local", "East")],
        "holiday_date date, holiday_name string, region string",
    )
    cal = {r.full_date: r.is_holiday for r in build_dim_date(spark, holidays).collect()}
    assert cal[dt.date(2024, 1, 1)] is True and cal[dt.date(2024, 1, 2)] is False
    assert sum(cal.values()) == 1
