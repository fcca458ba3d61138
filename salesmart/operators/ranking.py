"""Ranking, shares, running totals and period-over-period windows.

Global windows here run over already-aggregated rows (one per region, store,
product or period), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.money import ratio_half_up, safe_percent


def global_rank(value: str) -> Column:
    """Rank by ``value`` descending; ties share a rank and leave gaps; nulls last."""
    return F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("int")


def share_of_total(value: str, partition: list[str] | None = None) -> Column:
    """Percent of the total (of the partition), 2 places; null on a zero total."""
    w = Window.partitionBy(*(partition or []))
    return safe_percent(F.col(value), F.sum(value).over(w))


def running_total(value: str, *tiebreak: Column) -> Column:
    """Cumulative sum in order of ``value`` descending, then ``tiebreak``, on a ROWS frame."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(w).cast(model.MONEY_SUM)


def series_window(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def previous_period(value: str, keys: list[str], order: list[str]) -> Column:
    """The previous row's value in the series; null on the first row."""
    return F.lag(value).over(series_window(keys, order))



def moving_average(value: str, keys: list[str], order: list[str], n: int = 3, scale: int = 2) -> Column:
    """Mean of this row and up to n - 1 rows before it, exactly rounded."""
    w = series_window(keys, order).rowsBetween(1 - n, 0)
    return ratio_half_up(F.sum(value).over(w), F.count(value).over(w), scale)


def rank_within(value: str, keys: list[str]) -> Column:
    """Rank by ``value`` descending inside each group of ``keys``; ties leave gaps."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())).cast("int")


def dense_rank_within(value: str, keys: list[str]) -> Column:
    """Gapless rank by ``value`` descending inside each group of ``keys``; nulls last."""
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())).cast("int")


def with_ranks(
    rows: DataFrame, value: str, rank: str, keys: list[str] | None = None, running: str | None = None, tiebreak: str | None = None
) -> DataFrame:
    """Adds the rank by ``value`` within ``keys`` (as ``rank_within``) for any number of rows.

    Rows are spread over ranges of the value, so that no task holds them all.
    Each range is ranked by itself and moved on by the rows of the ranges
    before it; equal values share a range. ``running`` names a column for the
    running total, in which ``tiebreak`` orders equal values. The ranges are
    kept in a reliable checkpoint, since a second run could cut them elsewhere.
    """
    from salesmart.session import shared_dir

    shared_dir(rows.sparkSession)
    keys = keys or []
    falling = F.col(value).desc_nulls_last()
    placed = rows.repartitionByRange(*keys, falling).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    ranges = placed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(earlier).alias("_sum_before"),
    )
    here = Window.partitionBy(*keys, "_range")
    ranked = placed.join(before, [*keys, "_range"]).withColumn(
        rank, (F.rank().over(here.orderBy(falling)) + F.col("_rows_before")).cast("int")
    )
    if running is not None:
        in_order = here.orderBy(falling, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        so_far = F.sum(value).over(in_order)
        total = F.coalesce(so_far + F.col("_sum_before"), so_far, F.col("_sum_before"))
        ranked = ranked.withColumn(running, total.cast(model.MONEY_SUM))
    return ranked.drop("_range", "_rows_before", "_sum_before")


def top_and_bottom_by_dense_rank(perf: DataFrame, value: str, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Rows whose dense rank by ``value`` (descending, null last) is at most n, and above count - n.

    Only the n largest and the n smallest distinct values can qualify, so both
    tiers come from bounded top-n lists of distinct values joined back to the
    rows; the row count and the number of distinct values are scalar
    subqueries. No window spans all rows. ``perf`` is materialised once with a
    reliable checkpoint, so its inputs are read once for all these uses.
    """
    from salesmart.session import shared_dir

    shared_dir(perf.sparkSession)
    perf = perf.checkpoint(eager=True)
    values = perf.select(F.col(value).alias("_v")).distinct()
    rows = perf.agg(F.count(F.lit(1))).scalar()
    distinct_values = values.agg(F.count(F.lit(1))).scalar()
    top_values = values.orderBy(F.col("_v").desc_nulls_last()).limit(n)
    top_ranked = top_values.select(
        "_v", F.row_number().over(Window.orderBy(F.col("_v").desc_nulls_last())).alias("_rank")
    )
    low_values = values.orderBy(F.col("_v").asc_nulls_first()).limit(n)
    low_ranked = low_values.select(
        "_v",
        (distinct_values - F.row_number().over(Window.orderBy(F.col("_v").asc_nulls_first())) + 1).alias("_rank"),
    ).filter(F.col("_rank") > rows - F.lit(n))

    def attach(ranked: DataFrame) -> DataFrame:
        # At most n rows, so broadcasting is safe at any scale.
        joined = perf.join(F.broadcast(ranked), perf[value].eqNullSafe(ranked["_v"]), "inner")
        return joined.drop("_v").withColumnRenamed("_rank", "revenue_rank")

    return attach(top_ranked), attach(low_ranked)
