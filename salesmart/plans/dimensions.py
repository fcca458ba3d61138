"""Dimension tables: the calendar, stores, sales reps and the product change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions import calendar as cal


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included; no rows when start > end."""
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def nationwide_holidays(holidays: DataFrame) -> DataFrame:
    """Distinct days that the holiday list marks for every region (null region)."""
    return holidays.filter(F.col("region").isNull()).select(F.col("holiday_date").alias("full_date")).distinct()


def build_dim_date(
    spark: SparkSession,
    holidays: DataFrame | None = None,
    start: dt.date = model.CALENDAR_START,
    end: dt.date = model.CALENDAR_END,
) -> DataFrame:
    """Calendar dimension, one row per day of [start, end].

    ISO weekday and week, full English day and month names, calendar quarter and
    year (fiscal_year is the calendar year, not the ISO year), weekend flag, and
    is_holiday for days the holiday list marks with a null region.
    """
    days = date_spine(spark, start, end)
    if holidays is not None:
        # At most one row per calendar day, so its size is bounded by the span.
        flagged = F.broadcast(nationwide_holidays(holidays).withColumn("_holiday", F.lit(True)))
        days = days.join(flagged, "full_date", "left")
        holiday = F.coalesce(F.col("_holiday"), F.lit(False))
    else:
        holiday = F.lit(False)
    d = F.col("full_date")
    return days.select(
        cal.date_key(d).alias("date_id"),
        d.alias("full_date"),
        cal.iso_weekday(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.iso_week(d).alias("week_number"),
        F.month(d).cast("tinyint").alias("month_number"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("fiscal_year"),
        cal.is_weekend(d).alias("is_weekend"),
        holiday.alias("is_holiday"),
    )


def _default_active(df: DataFrame) -> DataFrame:
    return df.withColumn("is_active", F.coalesce(F.col("is_active"), F.lit(True)))


def load_dim_store(store_master: DataFrame) -> DataFrame:
    """Store dimension: master rows copied exactly; an unstated is_active becomes true."""
    return _default_active(store_master.select(*model.DIM_STORE_SCHEMA.fieldNames()))


def load_dim_sales_rep(rep_master: DataFrame) -> DataFrame:
    """Sales rep dimension: master rows copied exactly; an unstated is_active becomes true."""
    return _default_active(rep_master.select(*model.DIM_SALES_REP_SCHEMA.fieldNames()))


_PRODUCT_VALUES = [c for c in model.DIM_PRODUCT_SCHEMA.fieldNames() if c != "product_id"]


def latest_products(product_master: DataFrame) -> DataFrame:
    """Each product's version with the greatest updated_at, and that time.

    A (product_id, updated_at) pair identifies a version, so repeated feed rows
    and the feed's row order do not change the result. ``max_by`` aggregates
    partially before the shuffle, so a product with many versions costs no more
    than one with few.
    """
    latest = product_master.groupBy("product_id").agg(
        F.max_by(F.struct(*_PRODUCT_VALUES), F.col("updated_at")).alias("v"), F.max("updated_at").alias("updated_at")
    )
    return _default_active(latest.select("product_id", *[F.col(f"v.{c}").alias(c) for c in _PRODUCT_VALUES], "updated_at"))


def current_products(product_master: DataFrame) -> DataFrame:
    """Product dimension: the latest version of each product (see ``latest_products``)."""
    return latest_products(product_master).drop("updated_at")


def product_versions(product_master: DataFrame) -> DataFrame:
    """Distinct versions of the feed, one row per (product_id, updated_at)."""
    return product_master.dropDuplicates(["product_id", "updated_at"])


def product_version_history(product_master: DataFrame) -> DataFrame:
    """Dated product history: each version with its validity range.

    valid_to is the next version's updated_at (null for the latest), so the
    ranges of a product neither overlap nor leave gaps.
    """
    w = Window.partitionBy("product_id").orderBy("updated_at")
    versions = _default_active(product_versions(product_master))
    return versions.select(
        "product_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead("updated_at").over(w).isNull().alias("is_current"),
        *[c for c in _PRODUCT_VALUES],
    )


def product_price_changes(product_master: DataFrame) -> DataFrame:
    """Every version after a product's first with the previous price and cost and the price change."""
    from salesmart.functions.money import safe_percent

    w = Window.partitionBy("product_id").orderBy("updated_at")
    versions = product_versions(product_master).select(
        "product_id",
        "updated_at",
        F.lag("unit_price").over(w).alias("old_price"),
        F.col("unit_price").alias("new_price"),
        F.lag("unit_cost").over(w).alias("old_cost"),
        F.col("unit_cost").alias("new_cost"),
        F.row_number().over(w).alias("_n"),
    )
    return versions.filter(F.col("_n") > 1).select(
        "product_id",
        "updated_at",
        "old_price",
        "new_price",
        "old_cost",
        "new_cost",
        safe_percent(F.col("new_price") - F.col("old_price"), F.col("old_price")).alias("price_change_pct"),
    )


def extend_dim_date(
    spark: SparkSession,
    root: str,
    holidays: DataFrame | None = None,
    start: dt.date = model.CALENDAR_START,
    end: dt.date = model.CALENDAR_END,
) -> int:
    """Adds the days of [start, end] missing from the calendar table at ``root``.

    Existing rows win and are not rewritten; returns the number of days added.
    Running it again adds nothing.
    """
    from salesmart.sources.warehouse import insert_if_absent

    return insert_if_absent(spark, build_dim_date(spark, holidays, start, end), root, "dim_date", ["date_id"])
