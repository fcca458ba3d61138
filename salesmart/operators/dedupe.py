"""Repeated raw lines: removing them, reporting them, and measuring how late rows arrive.

A line is identified by its seven content columns; batch_id and exported_at
are not part of it. Spark's grouping treats nulls as equal and NaN as equal
to NaN, and compares text exactly, which is the rule for lines. All three
operators are one grouped aggregation with partial aggregation before the
shuffle, so a line repeated very many times costs no more than a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.calendar import parse_sale_date


def dedupe_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per line, carrying its earliest batch_id and that batch's exported_at."""
    first = raw.groupBy(*model.LINE_COLUMNS).agg(F.min(F.struct("batch_id", "exported_at")).alias("first"))
    return first.select(
        F.col("first.batch_id").alias("batch_id"),
        F.col("first.exported_at").alias("exported_at"),
        *model.LINE_COLUMNS,
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Lines that arrive more than once, with copies, distinct batches and first and last batch."""
    return (
        raw.groupBy(*model.LINE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .filter(F.col("copies") > 1)
    )


def late_arrival_report(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per export batch: rows, rows with a valid sale day, rows later than the allowance, largest lag."""
    lag = F.datediff(F.to_date(F.col("exported_at")), parse_sale_date(F.col("sale_date")))
    return raw.withColumn("_lag", lag).groupBy("batch_id").agg(
        F.min("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count("_lag").alias("dated_rows"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
