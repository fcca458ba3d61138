"""Estimated reports over the loaded facts, and the store network linked by reps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import components, sketches
from salesmart.plans.reports import facts_by_day
from salesmart.plans.star import Star


def approx_distinct_transactions(star: Star) -> DataFrame:
    """Estimated distinct transaction references per store and month, with the exact line count."""
    return (
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("store_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("month_number").cast("int").alias("month_number"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sketches.approx_distinct("transaction_ref").alias("transactions_estimate"),
        )
    )


def approx_line_revenue_quantiles(star: Star) -> DataFrame:
    """Estimated median and 90th percentile of line net revenue per category."""
    facts = star.fact_sales.filter(F.col("net_revenue").isNotNull()).join(
        star.dim_product.select("product_id", "category"), "product_id", "inner"
    )
    q = facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), sketches.approx_quantiles("net_revenue", [0.5, 0.9]).alias("q")
    )
    return q.select(
        "category",
        "lines",
        F.col("q")[0].cast("decimal(14,2)").alias("p50"),
        F.col("q")[1].cast("decimal(14,2)").alias("p90"),
    )


def approx_top_products(star: Star, share: float = 0.0045, counters: int = 2000) -> DataFrame:
    """Products selling at least about ``share`` of all units, from a one-pass heavy-hitter summary.

    With 2,000 counters per partition an estimate is at most 0.05 % of all
    units below the truth, so every product with at least 0.5 % is returned
    and none below 0.4 %.
    """
    hits = sketches.heavy_hitters(star.fact_sales, "product_id", "quantity", share, counters)
    return hits.select(F.col("product_id").cast("bigint"), F.col("weight_estimate").alias("units_estimate"))


def rep_store_components(star: Star) -> DataFrame:
    """Stores grouped into networks linked by reps who sell in more than one of them.

    Nodes are the selling stores of the facts; a rep links every store it sells
    at, and its home store when that is also a selling store.
    """
    sold = star.fact_sales.select("rep_id", "store_id").distinct()
    nodes = sold.select("store_id").distinct()
    home = (
        sold.select("rep_id")
        .distinct()
        .join(star.dim_sales_rep.select("rep_id", "store_id"), "rep_id", "inner")
        .join(nodes, "store_id", "left_semi")
    )
    edges = sold.unionByName(home.select("rep_id", "store_id"))
    labels = components.bipartite_components(edges, "store_id", "rep_id")
    return components.component_sizes(labels, "store_id").select(
        F.col("store_id").cast("bigint"), F.col("component_id").cast("bigint"), "component_size"
    )
