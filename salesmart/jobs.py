"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``raw_sale_rows``, ``store_master``, ``rep_master``,
``product_master``, ``product_targets`` and ``holiday_dates`` as
``<name>.parquet`` (the export also as CSV files in ``raw_sale_rows.csv``). Report jobs read the warehouse loaded from those inputs
(see ``salesmart.plans.loaded``: loaded once per set of input files, then
reused). Jobs whose purpose is a step of the load itself (cleaning, rejects,
dimensions, the load, checks) run that step from the raw inputs; jobs that
write tables write them under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.plans import baskets, changes, performance, reports
from salesmart.plans.star import Star
from salesmart.sources.inputs import read_input, read_inputs


def load_star(spark: SparkSession, folder: str) -> Star:
    """The star loaded from the folder's inputs (loaded once, then read from its warehouse)."""
    from salesmart.plans.loaded import loaded_star

    return loaded_star(spark, folder)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(load_star(spark, folder))


def regional_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_ranking(load_star(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_rollup(load_star(spark, folder))


def store_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_mom_growth(load_star(spark, folder))


def rep_quota_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_quota_attainment(load_star(spark, folder))


def top_bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_bottom_products(load_star(spark, folder))


def store_next_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_next_month_revenue(load_star(spark, folder))


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_ranking(load_star(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_margin(load_star(spark, folder))


def discount_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_mix_by_region(load_star(spark, folder))


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transaction_totals(load_star(spark, folder))


def region_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_category_revenue(load_star(spark, folder))


def monthly_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_yoy_growth(load_star(spark, folder))


def seasonal_peaks_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal_peaks(load_star(spark, folder), "month")


def seasonal_peaks_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal_peaks(load_star(spark, folder), "quarter")


def seasonal_peaks_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal_peaks(load_star(spark, folder), "weekday")


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_trend(load_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(load_star(spark, folder))


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geography_rollup(load_star(spark, folder))


def key_insights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_insights(load_star(spark, folder))


def rep_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_sales_ranking(load_star(spark, folder))


def rep_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_monthly_sales(load_star(spark, folder))


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_sales(load_star(spark, folder))


def away_from_home_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.away_from_home_sales(load_star(spark, folder))


def store_month_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_month_gap_report(load_star(spark, folder))


def holiday_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_sales_lift(load_star(spark, folder), read_input(spark, folder, "holiday_dates"))


def products_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_vs_target(load_star(spark, folder), read_input(spark, folder, "product_targets"))


# Load jobs: cleaning, rejects, audit, calendar, dimensions and the whole load.


def _dims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from salesmart.plans.etl import build_dimensions

    return build_dimensions(spark, read_inputs(spark, folder))


def read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the raw export with its declared schema and lands it unchanged as a Parquet table."""
    from salesmart.session import new_run_dir
    from salesmart.sources.files import land_raw_sales, read_landed_raw_sales

    path = new_run_dir(spark, "landing") + "/raw_sale_rows"
    land_raw_sales(read_input(spark, folder, "raw_sale_rows"), path)
    return read_landed_raw_sales(spark, path)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.cleaning import clean_sales as clean

    return clean(read_input(spark, folder, "raw_sale_rows"))


def reject_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table the load wrote: every raw row that did not become a fact, with its reason."""
    from salesmart.plans.loaded import loaded_rejects

    return loaded_rejects(spark, folder)


def etl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit counts recorded by the load run."""
    from salesmart.plans.loaded import loaded_audit

    return loaded_audit(spark, folder)


def unknown_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.facts import unknown_product_rows as unknown

    return unknown(read_input(spark, folder, "raw_sale_rows"), read_input(spark, folder, "product_master"))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.dimensions import current_products
    from salesmart.plans.facts import build_fact_sales as build

    products = current_products(read_input(spark, folder, "product_master"))
    return build(read_input(spark, folder, "raw_sale_rows"), products)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the calendar and writes it into an empty dim_date table."""
    from salesmart.plans.dimensions import build_dim_date as build
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "calendar")
    wh.load_if_empty(spark, build(spark, read_input(spark, folder, "holiday_dates")), root, "dim_date")
    return wh.read_table(spark, root, "dim_date")


def load_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.dimensions import load_dim_store as load
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "dim_store")
    wh.write_snapshot(load(read_input(spark, folder, "store_master")), root, "dim_store")
    return wh.read_table(spark, root, "dim_store")


def load_dim_sales_rep(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.dimensions import load_dim_sales_rep as load
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "dim_sales_rep")
    wh.write_snapshot(load(read_input(spark, folder, "rep_master")), root, "dim_sales_rep")
    return wh.read_table(spark, root, "dim_sales_rep")


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the product feed into an (initially empty) product dimension."""
    from salesmart.plans.etl import load_products
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "dim_product")
    load_products(spark, read_input(spark, folder, "product_master"), root)
    return wh.read_table(spark, root, "dim_product")


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole load into a new warehouse folder and returns the loaded facts."""
    from salesmart.plans import etl
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "warehouse")
    etl.run_etl(spark, read_inputs(spark, folder), root)
    return wh.read_facts(spark, root)


# Integrity checks over the dimensions a load produces.


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.quality import check_required_columns as check

    return check(_dims(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.quality import check_unique_keys as check

    return check(_dims(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.cleaning import clean_sales as clean
    from salesmart.operators.quality import check_foreign_keys as check

    raw = read_input(spark, folder, "raw_sale_rows")
    return check(_dims(spark, folder), clean(raw), read_input(spark, folder, "product_master"))


def check_store_type_domain(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.quality import check_store_type_domain as check

    return check(_dims(spark, folder)["dim_store"])


def check_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.quality import check_value_bounds as check

    return check(_dims(spark, folder))


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.etl import validate_star as validate

    return validate(spark, read_inputs(spark, folder))


# Raw export and product feed analysis.


def dedupe_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.dedupe import dedupe_raw_rows as dedupe

    return dedupe(read_input(spark, folder, "raw_sale_rows"))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.dedupe import duplicate_raw_rows as dups

    return dups(read_input(spark, folder, "raw_sale_rows"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.operators.dedupe import late_arrival_report as late

    return late(read_input(spark, folder, "raw_sale_rows"))


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the dated product history and writes it as a table."""
    from salesmart.plans.dimensions import product_version_history as history
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "product_history")
    built = history(read_input(spark, folder, "product_master"))
    wh.write_snapshot(built, root, "product_history")
    return wh.read_snapshot(spark, root, "product_history", built.schema)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.dimensions import product_price_changes as changes

    return changes(read_input(spark, folder, "product_master"))


def facts_priced_as_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.facts import facts_priced_as_of_sale as priced
    from salesmart.plans.star import classify

    inputs = read_inputs(spark, folder)
    return priced(classify(inputs.raw, _dims(spark, folder)), inputs.product_master)


def daily_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Materialises the daily per-store summary as a table and returns it."""
    from salesmart.session import new_run_dir
    from salesmart.sources import warehouse as wh

    root = new_run_dir(spark, "daily_summary")
    summary = reports.daily_store_summary(load_star(spark, folder))
    wh.write_snapshot(summary, root, "daily_store_summary")
    return wh.read_snapshot(spark, root, "daily_store_summary", summary.schema)


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the BI summary as a CSV folder with a header and returns the file read back."""
    from salesmart.session import new_run_dir
    from salesmart.sources.files import read_csv, write_csv

    path = new_run_dir(spark, "export") + "/summary_csv"
    summary = reports.export_summary(load_star(spark, folder))
    write_csv(summary, path)
    return read_csv(spark, path, summary)


# Incremental and streaming loads.


def resume_etl_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the export batches in steps, stops after the first step, restarts and finishes."""
    from salesmart.plans import incremental
    from salesmart.session import new_run_dir

    root = new_run_dir(spark, "incremental")
    inputs = read_inputs(spark, folder)
    incremental.load_batches(spark, inputs, root, stop_after_steps=1)
    incremental.load_batches(spark, inputs, root)
    return incremental.batch_report(spark, root)


def load_with_new_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the nightly batches, each with the products, prices, stores and reps known that night."""
    from salesmart.plans import incremental
    from salesmart.session import new_run_dir

    root = new_run_dir(spark, "nightly")
    incremental.load_batches(spark, read_inputs(spark, folder), root, as_known=True)
    return incremental.loaded_facts(spark, root)


def _stream_setup(spark: SparkSession, folder: str, label: str):
    from salesmart.plans.etl import build_dimensions
    from salesmart.session import new_run_dir
    from salesmart.streaming.common import raw_stream

    root = new_run_dir(spark, label)
    stream = raw_stream(spark, folder, file_name="raw_sale_rows.parquet", max_files_per_trigger=64)
    return root, stream, build_dimensions(spark, read_inputs(spark, folder))


def stream_clean_and_load(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.streaming import load

    root, stream, dims = _stream_setup(spark, folder, "stream_load")
    load.stream_clean_and_load(spark, stream, dims, root)
    return load.streamed_facts(spark, root)


def stream_store_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.streaming import load

    root, stream, dims = _stream_setup(spark, folder, "stream_months")
    load.stream_store_month_revenue(spark, stream, dims, root)
    return load.current_store_month_revenue(spark, root)


def stream_dedupe_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.streaming import dedupe

    root, stream, _ = _stream_setup(spark, folder, "stream_dedupe")
    dedupe.stream_dedupe_raw_rows(spark, stream, root)
    return dedupe.passed_rows(spark, root)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.streaming import late

    root, stream, _ = _stream_setup(spark, folder, "stream_late")
    late.stream_late_rows(spark, stream, root)
    return late.late_row_counts(spark, root)


def stream_quota_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.streaming import alerts

    root, stream, dims = _stream_setup(spark, folder, "stream_alerts")
    alerts.stream_quota_alerts(spark, stream, dims, root)
    return alerts.quota_alerts(spark, root)


def stream_closed_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket once, with the export batch after which no more of its lines were expected."""
    from salesmart.streaming import baskets as closing

    root, stream, dims = _stream_setup(spark, folder, "stream_baskets")
    closing.stream_closed_baskets(spark, stream, dims, root)
    return closing.closed_baskets(spark, root)


# Estimates and the store network.


def approx_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import estimates

    return estimates.approx_distinct_transactions(load_star(spark, folder))


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import estimates

    return estimates.approx_line_revenue_quantiles(load_star(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import estimates

    return estimates.approx_top_products(load_star(spark, folder))


def rep_store_components(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import estimates
    from salesmart.session import shared_dir

    shared_dir(spark)
    return estimates.rep_store_components(load_star(spark, folder))


# Learned estimates.


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import learning

    return learning.store_revenue_forecast(load_star(spark, folder))


def quota_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import learning

    return learning.quota_risk_scores(load_star(spark, folder))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans import learning

    return learning.store_segments(load_star(spark, folder))


# Further monitoring reports.


def rejects_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Reject counts per export batch and reason, to watch export quality night by night."""
    from salesmart.operators.cleaning import rejects_by_batch as by_batch
    from salesmart.plans.star import classify

    return by_batch(classify(read_input(spark, folder, "raw_sale_rows"), _dims(spark, folder)))


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets (a reference at one store on one day) per store and month."""
    return reports.basket_summary(load_star(spark, folder))


def check_fact_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable raw rows with a quantity, amount or reference that doesn't fit the fact table."""
    from salesmart.operators.bounds import facts_out_of_bounds
    from salesmart.plans.star import build_dimensions, classify

    inputs = read_inputs(spark, folder)
    return facts_out_of_bounds(classify(inputs.raw, build_dimensions(spark, inputs)))


def store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and margin of store types within each region."""
    return performance.store_type_performance(load_star(spark, folder))


def rep_tenure_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of each rep against the months since hiring."""
    return performance.rep_tenure_sales(load_star(spark, folder))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold in the 30 days before and after each price change."""
    return performance.price_change_impact(load_star(spark, folder), read_inputs(spark, folder).product_master)


def rep_quota_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which reps stayed below quota."""
    return performance.rep_quota_streaks(load_star(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy together, for shelf placement and bundles."""
    return performance.products_bought_together(load_star(spark, folder))


# Baskets and transactions.


def basket_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """What small, typical and large baskets are worth per region, to set free-delivery and bonus thresholds."""
    return baskets.basket_value_percentiles(load_star(spark, folder))


def unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines whose quantity is far above what is usual for the product: likely typing errors."""
    return baskets.unusual_quantities(load_star(spark, folder))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more products that customers buy together, and which one to offer to complete them."""
    return baskets.product_bundles(load_star(spark, folder))


def transactions_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per region over both years, over 2024 and over the weeks before Christmas 2024."""
    from salesmart.session import new_run_dir

    root, star = new_run_dir(spark, "sketches"), load_star(spark, folder)
    baskets.store_transaction_sketches(star, root)
    periods = [(dt.date(2023, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 11, 29), dt.date(2024, 12, 26))]
    return baskets.estimate_transactions(spark, root, star.dim_store, "region", periods)


def find_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the transaction with the most of them (of equals the first by name)."""
    from salesmart.session import new_run_dir

    root, star = new_run_dir(spark, "lookup"), load_star(spark, folder)
    baskets.store_lines_by_transaction(star, root)
    sizes = star.fact_sales.filter("transaction_ref is not null").groupBy("transaction_ref").count()
    largest = sizes.orderBy(F.desc("count"), "transaction_ref").first()
    return baskets.find_transaction(spark, root, star, largest.transaction_ref if largest else "")


# Changes, plans and master data upkeep.


def revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each category's revenue changed from 2023 to 2024: volume, list price, discount or product range."""
    return changes.revenue_change_causes(facts_priced_as_of_sale(spark, folder), _dims(spark, folder)["dim_product"])


def store_revenue_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a store's share of the chain's revenue moved to a lasting new level."""
    return changes.store_revenue_breaks(load_star(spark, folder))


def revenue_forecast_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of October to December 2024 for stores, regions and the chain, adding up for one budget."""
    from salesmart.plans.forecasts import revenue_forecast_by_level as forecast

    return forecast(load_star(spark, folder))


def similar_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Products, stores and reps that were probably entered twice, by nearly identical names."""
    from salesmart.operators.similarity import similar_names

    dims = _dims(spark, folder)
    found = [
        similar_names(dims[table], f"{kind}_id", f"{kind}_name").select(F.lit(table).alias("table_name"), "*")
        for table, kind in (("dim_product", "product"), ("dim_store", "store"), ("dim_sales_rep", "rep"))
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])
