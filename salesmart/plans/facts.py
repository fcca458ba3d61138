"""Fact rows: pricing clean sale rows and deriving the stored money measures.

An amount beyond its column is stored as null; ``operators.bounds.facts_out_of_bounds``
lists such rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import model


def gross_revenue(q: Column, price: Column) -> Column:
    """quantity x unit price."""
    return (q * price).try_cast("decimal(14,2)")


def net_revenue(q: Column, price: Column, discount_pct: Column) -> Column:
    """Gross revenue less the percentage discount, rounded to cents on each row (exact decimals)."""
    reduced = F.round(q * price * (F.lit(Decimal(100)) - discount_pct) * F.lit(Decimal("0.01")), 2).try_cast("decimal(14,2)")
    return F.when(discount_pct == 0, gross_revenue(q, price)).otherwise(reduced)


def gross_profit(q: Column, price: Column, cost: Column) -> Column:
    """quantity x (unit price - unit cost); the discount is ignored, so profit can exceed net revenue."""
    return (q * (price - cost)).try_cast("decimal(14,2)")


def surrogate_keys(start: Column | int = 0) -> Column:
    """Distinct bigint per row: ``start`` plus Spark's partition-based row id.

    Needs no shuffle or sort; ids are unique across partitions and across task
    retries, with gaps between partitions.
    """
    s = start if isinstance(start, Column) else F.lit(start)
    return (s.cast("bigint") + F.monotonically_increasing_id()).cast("bigint")


def load_time(at: dt.datetime | None = None) -> Column:
    """created_at of a load; a fixed time makes a load repeatable."""
    return F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()


def fact_columns(
    rows: DataFrame,
    price: str = "cur_price",
    cost: str = "cur_cost",
    first_sale_id: Column | int = 0,
    created_at: dt.datetime | None = None,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Projects priced clean rows onto the fact layout and derives the measures.

    ``rows`` carries the clean columns of ``with_clean_columns`` plus a unit price
    and cost. Its columns named in ``carried`` follow the facts' own.
    """
    q = F.col("clean_quantity")
    p = F.col(price)
    c = F.col(cost)
    d = F.col("clean_discount")
    return rows.select(
        surrogate_keys(first_sale_id).alias("sale_id"),
        "date_id",
        "product_id",
        "store_id",
        "rep_id",
        F.col("ref_number").alias("transaction_ref"),
        q.alias("quantity"),
        p.alias("unit_price"),
        c.alias("unit_cost"),
        d.alias("discount_pct"),
        gross_revenue(q, p).alias("gross_revenue"),
        net_revenue(q, p, d).alias("net_revenue"),
        gross_profit(q, p, c).alias("gross_profit"),
        load_time(created_at).alias("created_at"),
        *carried,
    )


def build_fact_sales(
    raw: DataFrame,
    products: DataFrame,
    first_sale_id: Column | int = 0,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Facts of every clean row whose product is known, at the product's current price.

    Store, rep and date are not checked here; ``products`` is the current product
    dimension (one row per product_id).
    """
    from salesmart.operators.cleaning import with_clean_columns

    rows = with_clean_columns(raw).filter(F.col("reason").isNull())
    prices = products.select("product_id", F.col("unit_price").alias("cur_price"), F.col("unit_cost").alias("cur_cost"))
    return fact_columns(rows.join(prices, "product_id", "inner"), first_sale_id=first_sale_id, created_at=created_at)


def unknown_product_rows(raw: DataFrame, product_master: DataFrame) -> DataFrame:
    """Clean rows whose product_id is absent from the catalogue, counted per product_id."""
    from salesmart.operators.cleaning import clean_sales

    known = product_master.select("product_id").distinct()
    return (
        clean_sales(raw)
        .join(known, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("units"))
    )


def price_as_of_sale(loadable: DataFrame, product_master: DataFrame) -> DataFrame:
    """Adds ``asof_price`` and ``asof_cost``: the version in force at the end of the sale day.

    The version with the greatest updated_at up to the end of the sale day is
    used; when every version is later, the earliest one. This is an as-of join:
    the distinct (product_id, sale day) pairs and the versions are stacked and
    ordered by time within each product, and a running "last known version"
    window picks the price. Work per product grows with its versions plus its
    sale days, never with their product.
    """
    from salesmart.plans.dimensions import product_versions

    versions = product_versions(product_master).select(
        "product_id",
        F.lit(None).cast("date").alias("sale_day"),
        F.col("updated_at").alias("ts"),
        F.lit(0).alias("kind"),
        F.col("unit_price").alias("v_price"),
        F.col("unit_cost").alias("v_cost"),
    )
    day_end = F.to_timestamp_ntz(F.date_add(F.col("sale_day"), 1)) - F.expr("INTERVAL 1 MICROSECOND")
    days = loadable.select("product_id", "sale_day").distinct().select(
        "product_id",
        "sale_day",
        day_end.alias("ts"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("decimal(10,2)").alias("v_price"),
        F.lit(None).cast("decimal(10,2)").alias("v_cost"),
    )
    by_time = Window.partitionBy("product_id").orderBy("ts", "kind")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stacked = versions.unionByName(days).select(
        "product_id",
        "sale_day",
        "ts",
        "kind",
        F.when(F.col("v_price").isNotNull(), F.struct("v_price", "v_cost")).alias("version"),
    )
    priced = stacked.select(
        "product_id",
        "sale_day",
        "kind",
        F.coalesce(
            F.last("version", ignorenulls=True).over(so_far), F.first("version", ignorenulls=True).over(whole)
        ).alias("in_force"),
    ).filter(F.col("kind") == 1)
    chosen = priced.select(
        "product_id",
        "sale_day",
        F.col("in_force.v_price").alias("asof_price"),
        F.col("in_force.v_cost").alias("asof_cost"),
    )
    return loadable.join(chosen, ["product_id", "sale_day"], "inner")


def facts_priced_as_of_sale(
    classified: DataFrame,
    product_master: DataFrame,
    first_sale_id: Column | int = 0,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Loaded facts re-priced at the product version in force on each sale day."""
    loadable = classified.filter(F.col("reason").isNull())
    priced = price_as_of_sale(loadable, product_master)
    return fact_columns(priced, "asof_price", "asof_cost", first_sale_id, created_at)


def with_measures(facts: DataFrame) -> DataFrame:
    """Adds the money measures to facts that have their quantity, price, cost and discount."""
    q, p, c, d = map(F.col, ("quantity", "unit_price", "unit_cost", "discount_pct"))
    return facts.withColumns({"gross_revenue": gross_revenue(q, p), "net_revenue": net_revenue(q, p, d), "gross_profit": gross_profit(q, p, c)})


def with_sale_month(facts: DataFrame) -> DataFrame:
    """Adds the yyyymm partition column of the fact table."""
    return facts.withColumn("sale_month", (F.col("date_id") / 100).cast("int"))
