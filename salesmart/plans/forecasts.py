"""Revenue forecasts for stores, regions and the chain that add up.

Each level is first forecast on its own, by what suits it. A least-squares
reconciliation then finds the store figures closest to all of these forecasts
at once, allowing each an error in proportion to its size. In a tree of stores,
regions and one total that takes grouped sums and no matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_index
from salesmart.plans.star import Star
from salesmart.session import shared_dir


def _seasonal_naive(revenue: DataFrame, keys: list[str], start: int, last: int, months: list[int]) -> DataFrame:
    """Revenue of the same month a year before, times how this year's months so far compare with last year's."""
    def within(first: int, end: int) -> Column:
        return F.sum(F.when(F.col("m").between(first, end), F.col("revenue")))

    past = [F.struct(F.lit(m).alias("m"), F.coalesce(within(m - 12, m - 12), F.lit(0.0)).alias("revenue")) for m in months]
    sums = revenue.groupBy(*keys).agg(F.array(*past).alias("past"), within(start + 12, last).alias("now"), within(start, last - 12).alias("then"))
    growth = F.when(F.col("then") > 0, F.greatest(F.coalesce("now", F.lit(0.0)), F.lit(0.0)) / F.col("then")).otherwise(1.0)
    return sums.select(*keys, F.explode("past").alias("p"), growth.alias("growth")).select(*keys, "p.m", F.greatest(F.col("p.revenue") * F.col("growth"), F.lit(0.0)).alias("own"))


def _store_forecasts(revenue: DataFrame, start: int, last: int, months: list[int]) -> DataFrame:
    """A store's mean month of this year, freed of the season, times the season of all stores together."""
    year = revenue.filter(F.col("m").between(start, start + 11)).groupBy((F.col("m") % 12).alias("month")).agg(F.sum("revenue").alias("r"))
    # at most twelve rows
    seasons = year.agg(F.map_from_entries(F.collect_list(F.struct("month", "r"))).alias("season"), F.avg("r").alias("mean")).select(F.transform_values("season", lambda _, r: r / F.col("mean")))

    def season(m: Column) -> Column:
        return F.coalesce(F.col("seasons")[m % 12], F.lit(1.0))

    sold = revenue.groupBy("store_id", "region").agg(F.min("m").alias("opened"), F.sum(F.when(F.col("m") > start + 11, F.col("revenue"))).alias("revenue"))
    sold = sold.withColumn("seasons", seasons.scalar())
    active = F.sequence(F.greatest(F.col("opened"), F.lit(start + 12)), F.lit(last))
    level = F.coalesce(F.col("revenue"), F.lit(0.0)) / F.aggregate(active, F.lit(0.0), lambda a, m: a + F.greatest(season(m), F.lit(0.0)))
    rows = sold.withColumn("level", F.coalesce(level, F.lit(0.0))).select("store_id", "region", "level", "seasons", F.explode(F.array(*map(F.lit, months))).alias("m"))
    return rows.select("store_id", "region", "m", F.greatest(F.col("level") * season(F.col("m")), F.lit(0.0)).alias("own"))


def revenue_forecast_by_level(star: Star, train_end: tuple[int, int] = (2024, 9), horizon: int = 3) -> DataFrame:
    """Net revenue of the ``horizon`` months after ``train_end``, which no fact after it touches.

    Rows of level store, region (of the selling stores; null is one) and total;
    each level's rows are the sums of those below, and none is negative.
    """
    shared_dir(star.fact_sales.sparkSession)
    end = train_end[0] * 100 + train_end[1]
    start, last = (train_end[0] - 1) * 12, train_end[0] * 12 + train_end[1] - 1
    months = list(range(last + 1, last + 1 + horizon))
    month = month_index(F.floor(F.col("sale_month") / 100), F.col("sale_month") % 100).cast("int")
    sold = star.fact_sales.filter(F.col("sale_month") <= end).groupBy("store_id", month.alias("m")).agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("revenue"))
    revenue = sold.join(star.dim_store.select("store_id", F.struct("region").alias("region")), "store_id").checkpoint()

    stores = _store_forecasts(revenue, start, last, months)
    regions = stores.groupBy("region", "m").agg(F.sum("own").alias("below")).join(_seasonal_naive(revenue, ["region"], start, last, months), ["region", "m"])
    # a sum of stores and a region's own forecast are equally uncertain, which halves the doubt about their mean
    regions = regions.select("region", "m", "below", ((F.col("below") + F.col("own")) / 2).alias("met"))
    total = regions.groupBy("m").agg(F.sum("met").alias("met_all"), F.sum("below").alias("below_all")).join(_seasonal_naive(revenue, [], start, last, months), "m")
    # so a third of what the total's own forecast still lacks or exceeds is spread over the regions by size
    spread = total.select("m", F.try_divide((F.col("own") - F.col("met_all")) / 3, "below_all").alias("more"))
    factor = F.greatest(F.coalesce(F.try_divide("met", "below") + F.col("more"), F.lit(1.0)), F.lit(0.0))
    factors = regions.join(F.broadcast(spread), "m").select("region", "m", factor.alias("factor"))
    final = stores.join(factors, ["region", "m"]).withColumn("forecast", F.col("own") * F.col("factor"))

    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), (F.col("region.region") if level != "total" else F.lit(None).cast("string")).alias("region"), (F.col("store_id") if level == "store" else F.lit(None)).cast("bigint").alias("store_id"))
        for level in ("store", "region", "total")
    ])
    summed = final.select(F.explode(levels).alias("l"), "m", "forecast").groupBy("l", "m").agg(F.sum("forecast").alias("forecast_revenue"))
    return summed.select("l.*", F.floor(F.col("m") / 12).cast("int").alias("fiscal_year"), (F.col("m") % 12 + 1).cast("int").alias("month_number"), "forecast_revenue")
