"""Reports over the star: trends, rankings, rollups, growth, quotas and product tiers.

Every report joins the facts to the dimensions it needs and aggregates; Spark
aggregates partially before each shuffle, so a busy store or product costs no
more than a quiet one. Windows run only on the aggregated rows. Money is summed
exactly as decimal(24,2) and percentages are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.money import growth_percent, money_sum, quota_status, ratio_half_up, safe_percent
from salesmart.operators import ranking
from salesmart.plans.star import Star


def _units(col: str = "quantity") -> Column:
    return F.sum(col).cast("bigint")


def _calendar(star: Star, *cols: str) -> DataFrame:
    # One row per calendar day: its size is bounded by the calendar span.
    return F.broadcast(star.dim_date.select("date_id", *cols))


def facts_by_day(star: Star, *cols: str) -> DataFrame:
    """Facts joined to the calendar columns ``cols``."""
    return star.fact_sales.join(_calendar(star, *cols), "date_id", "inner")


def _with_store(df: DataFrame, star: Star, *cols: str) -> DataFrame:
    return df.join(star.dim_store.select("store_id", *cols), "store_id", "inner")


def _with_product(df: DataFrame, star: Star, *cols: str) -> DataFrame:
    return df.join(star.dim_product.select("product_id", *cols), "product_id", "inner")


def _with_rep(df: DataFrame, star: Star, *cols: Column | str) -> DataFrame:
    return df.join(star.dim_sales_rep.select("rep_id", *cols), "rep_id", "inner")


def _resum(col: str | Column) -> Column:
    """Sum of partial money sums, back to decimal(24,2); null when every part is null."""
    return F.sum(col).cast(model.MONEY_SUM)


def by_key(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Facts aggregated by ``keys`` before any dimension attribute is joined.

    Joining attributes to these totals instead of to every fact keeps the
    shuffle (and any rollup's row expansion) proportional to the number of
    keys, not of facts.
    """
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        money_sum("net_revenue").alias("net"),
        money_sum("gross_profit").alias("profit"),
    )


def monthly_trend(star: Star) -> DataFrame:
    """Monthly line count, units, net revenue, gross profit and margin."""
    monthly = (
        facts_by_day(star, "fiscal_year", "month_number", "month_name")
        .groupBy("fiscal_year", "month_number", "month_name")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            _units().alias("units_sold"),
            money_sum("net_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
    )
    return monthly.select(
        F.col("fiscal_year").cast("int"),
        "month_name",
        F.col("month_number").cast("int"),
        "total_transactions",
        "units_sold",
        "net_revenue",
        "gross_profit",
        safe_percent(F.col("gross_profit"), F.col("net_revenue")).alias("margin_pct"),
    ).orderBy("fiscal_year", "month_number")


def regional_ranking(star: Star) -> DataFrame:
    """Regions ranked by net revenue with share of the total and a running total."""
    regions = (
        _with_store(by_key(star.fact_sales, ["store_id"]), star, "region")
        .groupBy("region")
        .agg(_resum("net").alias("total_revenue"), F.sum("units").cast("bigint").alias("total_units"))
    )
    return regions.select(
        "region",
        "total_revenue",
        "total_units",
        ranking.global_rank("total_revenue").alias("revenue_rank"),
        ranking.share_of_total("total_revenue").alias("revenue_share_pct"),
        ranking.running_total("total_revenue", F.col("region").asc_nulls_last()).alias("running_total"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())


def category_rollup(star: Star) -> DataFrame:
    """Category and subcategory totals with category subtotals and a grand total.

    Subtotal rows and real null values are both labelled "[ ALL ... ]"; the
    sort uses the unlabelled values, nulls last, detail rows before subtotals.
    Facts are totalled per product first, so the rollup expands product rows.
    """
    per_product = star.fact_sales.groupBy("product_id").agg(
        money_sum("net_revenue").alias("net"),
        _units().alias("units"),
        money_sum("gross_profit").alias("profit"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
    )
    rolled = (
        _with_product(per_product, star, "category", "subcategory")
        .rollup("category", "subcategory")
        .agg(
            _resum("net").alias("net_revenue"),
            F.sum("units").cast("bigint").alias("units_sold"),
            _resum("profit").alias("gross_profit"),
            F.sum("price_sum").alias("_price_sum"),
            F.sum("price_n").alias("_price_n"),
            F.grouping_id().alias("_level"),
        )
    )
    return rolled.orderBy(
        F.col("category").asc_nulls_last(), F.col("subcategory").asc_nulls_last(), "_level"
    ).select(
        F.coalesce("category", F.lit(model.ALL_CATEGORIES)).alias("category"),
        F.coalesce("subcategory", F.lit(model.ALL_SUBCATEGORIES)).alias("subcategory"),
        "net_revenue",
        "units_sold",
        "gross_profit",
        ratio_half_up(F.col("_price_sum"), F.col("_price_n"), 2).cast("decimal(12,2)").alias("avg_unit_price"),
    )


def store_name_months(star: Star) -> DataFrame:
    """Net revenue per store name (namesakes merge), year and month with facts."""
    per_store = by_key(facts_by_day(star, "fiscal_year", "month_number"), ["store_id", "fiscal_year", "month_number"])
    return (
        _with_store(per_store, star, "store_name")
        .groupBy("store_name", "fiscal_year", "month_number")
        .agg(_resum("net").alias("revenue"))
        .select(
            "store_name",
            F.col("fiscal_year").cast("int"),
            F.col("month_number").cast("int"),
            "revenue",
        )
    )


_SERIES = (["store_name"], ["fiscal_year", "month_number"])


def store_mom_growth(star: Star) -> DataFrame:
    """Month-over-month growth and three-month rolling average per store name.

    The series skips months without sales: the previous month is the previous
    row, and windows run across year ends.
    """
    keys, order = _SERIES
    monthly = store_name_months(star).withColumn("prev_month", ranking.previous_period("revenue", keys, order))
    return monthly.select(
        "store_name",
        "fiscal_year",
        "month_number",
        "revenue",
        "prev_month",
        growth_percent(F.col("revenue"), F.col("prev_month")).alias("mom_growth_pct"),
        ranking.moving_average("revenue", keys, order, 3).cast(model.MONEY_SUM).alias("rolling_3m_avg"),
    ).orderBy("store_name", "fiscal_year", "month_number")


def store_next_month_revenue(star: Star) -> DataFrame:
    """Each store name's monthly revenue beside its next month with sales."""
    keys, order = _SERIES
    nxt = Window.partitionBy(*keys).orderBy(*order)
    return store_name_months(star).select(
        "store_name",
        "fiscal_year",
        "month_number",
        "revenue",
        F.lead("fiscal_year").over(nxt).alias("next_fiscal_year"),
        F.lead("month_number").over(nxt).alias("next_month_number"),
        F.lead("revenue").over(nxt).alias("next_month_revenue"),
    )


def rep_quota_attainment(star: Star) -> DataFrame:
    """Monthly sales of each rep at each selling store against the rep's whole monthly quota."""
    per_rep_store = by_key(
        facts_by_day(star, "fiscal_year", "month_number"), ["rep_id", "store_id", "fiscal_year", "month_number"]
    )
    named = _with_store(_with_rep(per_rep_store, star, "rep_name", "monthly_quota"), star, "store_name")
    monthly = named.groupBy("rep_id", "rep_name", "monthly_quota", "store_name", "fiscal_year", "month_number").agg(
        _resum("net").alias("actual_sales")
    )
    actual, quota = F.col("actual_sales"), F.col("monthly_quota")
    ranked = ranking.with_ranks(monthly, "actual_sales", "rank_this_month", ["fiscal_year", "month_number"])
    return ranked.select(
        "rep_id",
        "rep_name",
        "store_name",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.col("month_number").cast("int").alias("month_number"),
        "monthly_quota",
        actual,
        (actual - quota).cast(model.MONEY_SUM).alias("variance"),
        safe_percent(actual, quota, 1).alias("quota_attainment_pct"),
        "rank_this_month",
        quota_status(actual, quota).alias("quota_status"),
    ).orderBy("fiscal_year", "month_number", "rank_this_month")


def product_performance(star: Star) -> DataFrame:
    """Net revenue and units per product_id (namesakes stay apart)."""
    totals = by_key(star.fact_sales, ["product_id"]).select(
        "product_id", F.col("net").alias("net_revenue"), F.col("units").alias("units_sold")
    )
    return _with_product(totals, star, "product_name", "category")


def top_bottom_products(star: Star, n: int = 10) -> DataFrame:
    """Best and worst products by net revenue as tiers "Top n" and "Bottom n".

    Dense rank by revenue (null last); Top holds ranks up to n, Bottom the ranks
    above (products with facts) - n, so ties can change either tier's size and a
    product can be in both.
    """
    top, bottom = ranking.top_and_bottom_by_dense_rank(product_performance(star), "net_revenue", n)
    cols = ["tier", "product_id", "product_name", "category", "net_revenue", "units_sold", "revenue_rank"]
    tiers = top.withColumn("tier", F.lit(f"Top {n}")).select(*cols).unionByName(
        bottom.withColumn("tier", F.lit(f"Bottom {n}")).select(*cols)
    )
    return tiers.withColumn("revenue_rank", F.col("revenue_rank").cast("int")).orderBy("tier", "revenue_rank")


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Products with dense revenue rank up to n within their category (null category is a group)."""
    perf = product_performance(star)
    ranked = perf.withColumn("category_rank", ranking.dense_rank_within("net_revenue", ["category"]))
    return (
        ranked.filter(F.col("category_rank") <= n)
        .select("category", "product_id", "product_name", "net_revenue", "units_sold", "category_rank")
        .orderBy("category", "category_rank", "product_id")
    )


def monthly_yoy_growth(star: Star) -> DataFrame:
    """Each month's revenue against the same month of the year before.

    The previous year's revenue comes from a range frame of exactly one year
    over the months of the same number, so it is null when that month had no
    facts, and the monthly totals are computed once.
    """
    monthly = (
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("fiscal_year", "month_number")
        .agg(money_sum("net_revenue").alias("revenue"))
        .select(F.col("fiscal_year").cast("int"), F.col("month_number").cast("int"), "revenue")
    )
    year_before = Window.partitionBy("month_number").orderBy("fiscal_year").rangeBetween(-1, -1)
    with_prev = monthly.withColumn(
        "prev_year_revenue", F.sum("revenue").over(year_before).cast(model.MONEY_SUM)
    ).withColumn(
        "prev_year_revenue",
        F.when(F.count("revenue").over(year_before) > 0, F.col("prev_year_revenue")),
    )
    return with_prev.select(
        "fiscal_year",
        "month_number",
        "revenue",
        "prev_year_revenue",
        growth_percent(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"),
    )


def seasonal_peaks(star: Star, grain: str) -> DataFrame:
    """Revenue, share and rank by month of year, quarter or ISO weekday, pooling years."""
    grains = {
        "month": (["month_number", "month_name"], "month_number"),
        "quarter": (["quarter"], "quarter"),
        "weekday": (["day_of_week", "day_name"], "day_of_week"),
    }
    cols, key = grains[grain]
    periods = (
        facts_by_day(star, *cols)
        .groupBy(*cols)
        .agg(money_sum("net_revenue").alias("net_revenue"), _units().alias("units_sold"))
    )
    return periods.select(
        F.col(key).cast("int").alias(key),
        *[c for c in cols if c != key],
        "net_revenue",
        "units_sold",
        ranking.share_of_total("net_revenue").alias("revenue_share_pct"),
        ranking.global_rank("net_revenue").alias("revenue_rank"),
    )


def weekly_trend(star: Star) -> DataFrame:
    """Lines, units, revenue and profit by calendar year and ISO week number."""
    return (
        facts_by_day(star, "fiscal_year", "week_number")
        .groupBy("fiscal_year", "week_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _units().alias("units_sold"),
            money_sum("net_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .select(
            F.col("fiscal_year").cast("int"),
            F.col("week_number").cast("int"),
            "lines",
            "units_sold",
            "net_revenue",
            "gross_profit",
        )
        .orderBy("fiscal_year", "week_number")
    )


def geography_rollup(star: Star) -> DataFrame:
    """Revenue, units and selling stores by region, province and city with subtotals.

    Facts are totalled per store first; each store then is one row of the
    rollup, so counting rows counts distinct selling stores.
    """
    per_store = _with_store(by_key(star.fact_sales, ["store_id"]), star, "region", "province", "city")
    rolled = per_store.rollup("region", "province", "city").agg(
        _resum("net").alias("net_revenue"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.count("store_id").cast("int").alias("stores"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "city")
        .when(F.col("_level") == 1, "province")
        .when(F.col("_level") == 3, "region")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "province", "city", "net_revenue", "units_sold", "stores")


def store_ranking(star: Star) -> DataFrame:
    """Stores ranked by net revenue with share of the total and a running total."""
    stores = (
        star.fact_sales.groupBy("store_id")
        .agg(money_sum("net_revenue").alias("total_revenue"), _units().alias("total_units"))
        .join(star.dim_store.select("store_id", "store_name", "region"), "store_id", "inner")
    )
    ranked = ranking.with_ranks(stores, "total_revenue", "revenue_rank", running="running_total", tiebreak="store_id")
    everything = ranked.agg(F.sum("total_revenue")).scalar()
    return ranked.select(
        "store_id",
        "store_name",
        "region",
        "total_revenue",
        "total_units",
        "revenue_rank",
        safe_percent(F.col("total_revenue"), everything).alias("revenue_share_pct"),
        "running_total",
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "store_id")


def category_margin(star: Star) -> DataFrame:
    """Net revenue, units, gross profit and margin per product category."""
    cats = (
        _with_product(by_key(star.fact_sales, ["product_id"]), star, "category")
        .groupBy("category")
        .agg(
            _resum("net").alias("net_revenue"),
            F.sum("units").cast("bigint").alias("units_sold"),
            _resum("profit").alias("gross_profit"),
        )
    )
    return cats.select(
        "category",
        "net_revenue",
        "units_sold",
        "gross_profit",
        safe_percent(F.col("gross_profit"), F.col("net_revenue")).alias("margin_pct"),
    ).orderBy(F.col("net_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def discount_mix_by_region(star: Star) -> DataFrame:
    """Discounted versus full-price lines and revenue per region."""
    d = F.col("discount_pct")
    net = F.col("net_revenue")
    per_store = star.fact_sales.groupBy("store_id").agg(
        F.count_if(d > 0).alias("dl"),
        F.count_if(d == 0).alias("fl"),
        money_sum(F.when(d > 0, net)).alias("dr"),
        money_sum(F.when(d == 0, net)).alias("fr"),
    )
    zero = F.lit(0).cast(model.MONEY_SUM)
    regions = (
        _with_store(per_store, star, "region")
        .groupBy("region")
        .agg(
            F.sum("dl").cast("bigint").alias("discounted_lines"),
            F.sum("fl").cast("bigint").alias("full_price_lines"),
            F.coalesce(_resum("dr"), zero).alias("discounted_revenue"),
            F.coalesce(_resum("fr"), zero).alias("full_price_revenue"),
        )
    )
    disc, full = F.col("discounted_revenue"), F.col("full_price_revenue")
    return regions.select(
        "region",
        "discounted_lines",
        "full_price_lines",
        "discounted_revenue",
        "full_price_revenue",
        safe_percent(disc, disc + full).alias("discounted_share_pct"),
    )


def transaction_totals(star: Star) -> DataFrame:
    """Totals per transaction reference, with how many stores and days reuse it.

    One grouping does it all: a reference's sets hold no more than the stores and days there are.
    """
    lines = facts_by_day(star, "full_date").filter(F.col("transaction_ref").isNotNull())
    return lines.groupBy("transaction_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units_sold"),
        money_sum("net_revenue").alias("net_revenue"),
        F.size(F.collect_set("store_id")).alias("stores"),
        F.size(F.collect_set("full_date")).alias("days"),
        F.min("full_date").alias("first_date"),
    )


def region_category_revenue(star: Star) -> DataFrame:
    """Net revenue of each category within each region, with its share and rank there."""
    cells = (
        _with_product(_with_store(star.fact_sales, star, "region"), star, "category")
        .groupBy("region", "category")
        .agg(money_sum("net_revenue").alias("net_revenue"), _units().alias("units_sold"))
    )
    return cells.select(
        "region",
        "category",
        "net_revenue",
        "units_sold",
        ranking.share_of_total("net_revenue", ["region"]).alias("region_share_pct"),
        ranking.rank_within("net_revenue", ["region"]).alias("rank_in_region"),
    )


def daily_store_summary(star: Star) -> DataFrame:
    """Daily per-store lines, distinct transactions, units, revenue and profit.

    Transactions are told apart by themselves, so that the sums, which combine
    before the shuffle, don't have to be kept and moved for each of them.
    """
    day = ["store_id", "date_id"]
    sums = star.fact_sales.groupBy(*day).agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units_sold"),
        money_sum("net_revenue").alias("net_revenue"),
        money_sum("gross_profit").alias("gross_profit"),
    )
    refs = star.fact_sales.select(*day, "transaction_ref").distinct()
    counts = refs.groupBy(*day).agg(F.count("transaction_ref").alias("transactions"))
    days = sums.join(counts, day).join(_calendar(star, "full_date"), "date_id")
    return days.select("store_id", "full_date", "lines", "transactions", "units_sold", "net_revenue", "gross_profit")


def rep_sales_ranking(star: Star) -> DataFrame:
    """Reps ranked by total net revenue over all stores and months."""
    reps = (
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("rep_id")
        .agg(
            money_sum("net_revenue").alias("total_sales"),
            _units().alias("units_sold"),
            F.countDistinct("fiscal_year", "month_number").cast("int").alias("active_months"),
        )
        .join(
            star.dim_sales_rep.select("rep_id", "rep_name", F.col("store_id").alias("home_store_id")),
            "rep_id",
            "inner",
        )
    )
    return ranking.with_ranks(reps, "total_sales", "sales_rank").select(
        "rep_id", "rep_name", "home_store_id", "total_sales", "units_sold", "active_months", "sales_rank"
    )


def rep_months(star: Star) -> DataFrame:
    """Each rep's net revenue per year and month over all selling stores, with the quota."""
    return _with_rep(
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("rep_id", "fiscal_year", "month_number")
        .agg(money_sum("net_revenue").alias("actual_sales")),
        star,
        "monthly_quota",
    ).select(
        "rep_id",
        F.col("fiscal_year").cast("int"),
        F.col("month_number").cast("int"),
        "monthly_quota",
        "actual_sales",
    )


def rep_monthly_sales(star: Star) -> DataFrame:
    """Each rep's all-store monthly revenue against the quota, with attainment and status."""
    actual, quota = F.col("actual_sales"), F.col("monthly_quota")
    return rep_months(star).select(
        "rep_id",
        "fiscal_year",
        "month_number",
        "monthly_quota",
        "actual_sales",
        safe_percent(actual, quota, 1).alias("quota_attainment_pct"),
        quota_status(actual, quota).alias("quota_status"),
    )


def product_monthly_sales(star: Star) -> DataFrame:
    """Monthly lines, units, revenue and profit per product."""
    return (
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("product_id", "fiscal_year", "month_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _units().alias("units_sold"),
            money_sum("net_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .select(
            "product_id",
            F.col("fiscal_year").cast("int"),
            F.col("month_number").cast("int"),
            "lines",
            "units_sold",
            "net_revenue",
            "gross_profit",
        )
    )


def away_from_home_sales(star: Star) -> DataFrame:
    """How much of each rep's revenue is sold away from the rep's home store."""
    per_store = by_key(star.fact_sales, ["rep_id", "store_id"]).join(
        star.dim_sales_rep.select("rep_id", F.col("store_id").alias("home_store_id")), "rep_id", "inner"
    )
    away = ~F.col("store_id").eqNullSafe(F.col("home_store_id"))
    reps = per_store.groupBy("rep_id", "home_store_id").agg(
        _resum("net").alias("total_sales"),
        F.coalesce(F.sum(F.when(away, F.col("lines"))), F.lit(0)).cast("bigint").alias("away_lines"),
        F.coalesce(_resum(F.when(away, F.col("net"))), F.lit(0).cast(model.MONEY_SUM)).alias("away_sales"),
    )
    return reps.select(
        "rep_id",
        "home_store_id",
        "total_sales",
        "away_lines",
        "away_sales",
        safe_percent(F.col("away_sales"), F.col("total_sales")).alias("away_share_pct"),
    )


def store_month_gap_report(star: Star) -> DataFrame:
    """Months without sales inside each store's first-to-last month span.

    Each store's span is expanded into its months (bounded by the calendar),
    and months with facts are removed with an anti join.
    """
    idx = F.col("fiscal_year").cast("int") * 12 + F.col("month_number").cast("int") - 1
    present = (
        facts_by_day(star, "fiscal_year", "month_number").select("store_id", idx.alias("m")).distinct()
    )
    spans = present.groupBy("store_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    inside = spans.filter(F.col("hi") - F.col("lo") > 1).select(
        "store_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("m")
    )
    gaps = inside.join(present, ["store_id", "m"], "left_anti")
    return gaps.select(
        "store_id",
        F.floor(F.col("m") / 12).cast("int").alias("fiscal_year"),
        (F.col("m") % 12 + 1).cast("int").alias("month_number"),
    )


def holiday_sales_lift(star: Star, holidays: DataFrame) -> DataFrame:
    """Average daily revenue on holidays against other days, per region.

    A day is a holiday for a region when the list names it for every region
    (null region) or for exactly that region text.
    """
    days = (
        _with_store(by_key(facts_by_day(star, "full_date"), ["store_id", "full_date"]), star, "region")
        .filter(F.col("region").isNotNull())
        .groupBy("region", "full_date")
        .agg(_resum("net").alias("revenue"))
    )
    # The holiday list holds at most one row per day and region; it is small.
    everywhere = holidays.filter(F.col("region").isNull()).select(
        F.col("holiday_date").alias("full_date"), F.lit(True).alias("_all")
    ).distinct()
    regional = holidays.filter(F.col("region").isNotNull()).select(
        F.col("holiday_date").alias("full_date"), "region", F.lit(True).alias("_own")
    ).distinct()
    flagged = days.join(everywhere, "full_date", "left").join(regional, ["full_date", "region"], "left")
    is_holiday = F.col("_all").isNotNull() | F.col("_own").isNotNull()
    per_region = flagged.groupBy("region").agg(
        F.count_if(is_holiday).cast("int").alias("holiday_days"),
        F.count_if(~is_holiday).cast("int").alias("regular_days"),
        F.sum(F.when(is_holiday, F.col("revenue"))).alias("_h"),
        F.sum(F.when(~is_holiday, F.col("revenue"))).alias("_r"),
    )
    h_avg = ratio_half_up(F.col("_h"), F.col("holiday_days"), 2).cast(model.MONEY_SUM)
    r_avg = ratio_half_up(F.col("_r"), F.col("regular_days"), 2).cast(model.MONEY_SUM)
    out = per_region.select(
        "region",
        "holiday_days",
        "regular_days",
        F.when(F.col("holiday_days") > 0, h_avg).alias("holiday_avg_revenue"),
        F.when(F.col("regular_days") > 0, r_avg).alias("regular_avg_revenue"),
    )
    return out.withColumn(
        "lift_pct", growth_percent(F.col("holiday_avg_revenue"), F.col("regular_avg_revenue"))
    )


def products_vs_target(star: Star, targets: DataFrame) -> DataFrame:
    """Each current product target against the year's net revenue; unsold counts as 0.00.

    The current target of a product and year is the row with the latest set_at.
    """
    current = targets.groupBy("product_id", "target_year").agg(
        F.max_by("target_revenue", "set_at").alias("target_revenue")
    )
    actual = (
        facts_by_day(star, "fiscal_year")
        .groupBy("product_id", F.col("fiscal_year").cast("int").alias("target_year"))
        .agg(money_sum("net_revenue").alias("actual_revenue"))
    )
    joined = (
        current.withColumn("target_year", F.col("target_year").cast("int"))
        .join(actual, ["product_id", "target_year"], "left")
        .join(star.dim_product.select("product_id", "product_name"), "product_id", "left")
    )
    act = F.coalesce(F.col("actual_revenue"), F.lit(0).cast(model.MONEY_SUM))
    tgt = F.col("target_revenue")
    return joined.select(
        "product_id",
        "target_year",
        "product_name",
        "target_revenue",
        act.alias("actual_revenue"),
        (act - tgt).cast(model.MONEY_SUM).alias("variance"),
        safe_percent(act, tgt).alias("attainment_pct"),
        (act < tgt).alias("below_target"),
    )


def export_summary(star: Star) -> DataFrame:
    """Units, revenue and profit by year, month, region and category."""
    facts = _with_product(_with_store(facts_by_day(star, "fiscal_year", "month_number"), star, "region"), star, "category")
    return (
        facts.groupBy("fiscal_year", "month_number", "region", "category")
        .agg(
            _units().alias("units_sold"),
            money_sum("net_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
        .select(
            F.col("fiscal_year").cast("int"),
            F.col("month_number").cast("int"),
            "region",
            "category",
            "units_sold",
            "net_revenue",
            "gross_profit",
        )
    )


def key_insights(star: Star) -> DataFrame:
    """Five headline facts: top-two region share, top category by revenue, units and margin, top rep.

    Groups with a null name are left out; ties go to the first name in
    ascending order. Each pick is a bounded top-n over aggregated rows. Facts
    are read twice: totalled per product, and per rep and store, which gives
    the totals of both. These totals, each used several times, are materialised
    with a reliable checkpoint.
    """
    from salesmart.session import shared_dir

    shared_dir(star.fact_sales.sparkSession)
    by_product = by_key(star.fact_sales, ["product_id"]).checkpoint(eager=True)
    by_seller = star.fact_sales.groupBy("rep_id", "store_id").agg(money_sum("net_revenue").alias("net")).checkpoint(eager=True)
    total = by_seller.agg(_resum("net")).scalar()
    regions = (
        _with_store(by_seller, star, "region")
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(_resum("net").alias("rev"))
    )
    top2 = regions.orderBy(F.col("rev").desc_nulls_last(), "region").limit(2)
    two = top2.agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(-F.col("rev"), F.col("region")))), lambda s: s["region"]), " & ").alias("subject"),
        F.sum("rev").alias("rev"),
    )
    region_row = two.select(
        F.lit("top_two_regions_share").alias("insight"),
        F.when(F.col("n") == 2, F.col("subject")).alias("subject"),
        F.when(F.col("n") == 2, safe_percent(F.col("rev"), total)).cast(model.MONEY_SUM).alias("value"),
    )
    cats = (
        _with_product(by_product, star, "category")
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            _resum("net").alias("rev"),
            F.sum("units").cast("bigint").alias("units"),
            _resum("profit").alias("profit"),
        )
        .withColumn("margin", safe_percent(F.col("profit"), F.col("rev")))
        .withColumn("exact_margin", F.col("profit") / F.when(F.col("rev") != 0, F.col("rev")))
    )

    def best(df: DataFrame, name: str, value: str, insight: str, *tiebreak: str, rank: str | None = None) -> DataFrame:
        pick = df.orderBy(F.col(rank or value).desc_nulls_last(), *tiebreak).limit(1)
        # An ungrouped aggregate yields exactly one row, null when there is no group.
        return pick.agg(
            F.first(F.col(name)).alias("subject"), F.first(F.col(value)).cast(model.MONEY_SUM).alias("value")
        ).select(F.lit(insight).alias("insight"), "subject", "value")

    reps = (
        by_seller.groupBy("rep_id")
        .agg(_resum("net").alias("rev"))
        .join(star.dim_sales_rep.select("rep_id", "rep_name"), "rep_id", "inner")
        .filter(F.col("rep_name").isNotNull())
    )
    return (
        region_row.unionByName(best(cats, "category", "rev", "top_category_by_revenue", "category"))
        .unionByName(best(cats, "category", "units", "top_category_by_units", "category"))
        .unionByName(best(cats, "category", "margin", "top_category_by_margin", "category", rank="exact_margin"))
        .unionByName(best(reps, "rep_name", "rev", "top_rep_by_sales", "rep_name", "rep_id"))
    )


def basket_summary(star: Star) -> DataFrame:
    """Baskets per store and month: a basket is one transaction reference at one store on one day.

    Reports the number of baskets, their lines, the mean lines and mean net
    revenue per basket (2 places, half away from zero) and the largest basket.
    Lines without a reference belong to no basket.
    """
    baskets = (
        facts_by_day(star, "full_date", "fiscal_year", "month_number")
        .filter(F.col("transaction_ref").isNotNull())
        .groupBy("store_id", "fiscal_year", "month_number", "full_date", "transaction_ref")
        .agg(F.count(F.lit(1)).alias("n"), money_sum("net_revenue").alias("rev"))
    )
    per_month = baskets.groupBy("store_id", "fiscal_year", "month_number").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("n").alias("lines"),
        money_sum("rev").alias("_rev"),
        F.count("rev").alias("_priced"),
        F.max("rev").alias("max_basket_revenue"),
    )
    return per_month.select(
        "store_id",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.col("month_number").cast("int").alias("month_number"),
        "baskets",
        "lines",
        ratio_half_up(F.col("lines"), F.col("baskets"), 2).cast(model.PERCENT).alias("avg_lines_per_basket"),
        ratio_half_up(F.col("_rev"), F.col("_priced"), 2).cast(model.MONEY_SUM).alias("avg_basket_revenue"),
        "max_basket_revenue",
    )
