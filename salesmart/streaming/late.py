"""Streaming count of on-time and late clean rows under a seven-day event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.cleaning import clean_sales
from salesmart.streaming.common import EpochCommits, exactly_once, run_to_end

_INFO = T.StructType([T.StructField("max_sale_day", T.DateType())])
_COUNTS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("on_time_lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("on_time_units", T.LongType()),
    ]
)


def stream_late_rows(spark: SparkSession, stream: DataFrame, root: str, delay_days: int = 7) -> None:
    """Counts clean rows per store and sale day as on time or late.

    The watermark before export batch b is the latest sale day of clean rows
    in earlier batches minus ``delay_days``; a row is late when its sale day is
    earlier. Each epoch computes the watermark of every batch it holds from a
    running maximum over its batches (one row per batch) and the maximum
    carried in the ledger, so the result depends only on batch order, not on
    how batches group into epochs.
    """
    commits = EpochCommits(spark, root, _INFO)

    def body(batch: DataFrame, epoch: int, attempt: str) -> dict:
        prev = commits.latest_before(epoch)
        carried = None if prev is None else prev["max_sale_day"]
        clean = clean_sales(batch).persist()
        per_batch = clean.groupBy("batch_id").agg(F.max("sale_date").alias("batch_max"))
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.greatest(F.max("batch_max").over(before), F.lit(carried).cast("date"))
        marks = per_batch.select("batch_id", F.date_sub(earlier, delay_days).alias("watermark"))
        flagged = clean.join(marks, "batch_id", "inner").withColumn(
            "late", F.coalesce(F.col("sale_date") < F.col("watermark"), F.lit(False))
        )
        counts = flagged.groupBy("store_id", "sale_date").agg(
            F.count_if(~F.col("late")).alias("on_time_lines"),
            F.count_if(F.col("late")).alias("late_lines"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("on_time_units"),
        )
        commits.write(counts, "late_counts", epoch, attempt)
        top = clean.agg(F.max("sale_date")).first()[0]
        clean.unpersist()
        newest = max(d for d in (carried, top) if d is not None) if (carried or top) else None
        return {"max_sale_day": newest}

    run_to_end(stream.writeStream.foreachBatch(exactly_once(commits, body)), f"{root}/_checkpoint")


def late_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts summed over every committed epoch."""
    rows = EpochCommits(spark, root, _INFO).read("late_counts", _COUNTS)
    return rows.groupBy("store_id", "sale_date").agg(
        F.sum("on_time_lines").cast("bigint").alias("on_time_lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
        F.sum("on_time_units").cast("bigint").alias("on_time_units"),
    )
