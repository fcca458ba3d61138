"""The star schema as a bundle of DataFrames, built from raw inputs or read from a warehouse."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.cleaning import classify_raw_rows, classify_when_exported
from salesmart.plans import dimensions as dims
from salesmart.plans.facts import fact_columns, with_sale_month
from salesmart.sources.inputs import SalesInputs


@dataclass(frozen=True)
class Star:
    """Calendar, store, rep and product dimensions around the line-item facts.

    The facts also carry ``sale_month`` (yyyymm): a filter on it skips the other months' files.
    """

    dim_date: DataFrame
    dim_store: DataFrame
    dim_sales_rep: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame


def build_dimensions(spark: SparkSession, inputs: SalesInputs) -> dict[str, DataFrame]:
    """The four dimensions a load of ``inputs`` produces, planned lazily."""
    return {
        "dim_date": dims.build_dim_date(spark, inputs.holiday_dates),
        "dim_store": dims.load_dim_store(inputs.store_master),
        "dim_sales_rep": dims.load_dim_sales_rep(inputs.rep_master),
        "dim_product": dims.current_products(inputs.product_master),
    }


def classify(raw: DataFrame, dimensions: dict[str, DataFrame], product_master: DataFrame | None = None) -> DataFrame:
    """Classifies raw rows against the dimensions (see ``classify_raw_rows``).

    Known products are every product_id of the catalogue; all of them are in
    the current product dimension, which also gives the price.
    """
    return classify_raw_rows(
        raw,
        dimensions["dim_product"],
        dimensions["dim_store"].select("store_id"),
        dimensions["dim_sales_rep"].select("rep_id"),
        dimensions["dim_date"].select("date_id"),
    )


def classify_as_known(raw: DataFrame, dimensions: dict[str, DataFrame], product_master: DataFrame) -> DataFrame:
    """Classifies raw rows by the master data known at their export (see ``classify_when_exported``)."""
    return classify_when_exported(
        raw,
        dims.product_version_history(product_master),
        dimensions["dim_store"],
        dimensions["dim_sales_rep"],
        dimensions["dim_date"].select("date_id"),
    )


def loaded_facts(
    classified: DataFrame, first_sale_id: int = 0, created_at: dt.datetime | None = None
) -> DataFrame:
    """Facts of the rows that pass every rule, priced at the current product version."""
    return fact_columns(classified.filter(F.col("reason").isNull()), first_sale_id=first_sale_id, created_at=created_at)


def star_from_raw(spark: SparkSession, inputs: SalesInputs, created_at: dt.datetime | None = None) -> Star:
    """The star a load of ``inputs`` produces, as lazy DataFrames (nothing is written).

    Reports over it plan the whole way from the raw files, so Catalyst prunes
    the raw columns a report does not need.
    """
    d = build_dimensions(spark, inputs)
    facts = with_sale_month(loaded_facts(classify(inputs.raw, d), created_at=created_at))
    return Star(d["dim_date"], d["dim_store"], d["dim_sales_rep"], d["dim_product"], facts)


def star_from_warehouse(spark: SparkSession, root: str) -> Star:
    """Reads the five star tables of a warehouse folder."""
    from salesmart.sources.warehouse import read_loads, read_table

    dimensions = [read_table(spark, root, name) for name in model.STAR_SCHEMAS if name != "fact_sales"]
    return Star(*dimensions, read_loads(spark, root, "fact_sales"))
