"""Streaming dedupe of the raw export with a 30-day memory of passed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.streaming.common import EpochCommits, exactly_once, run_to_end


def _line_match(left: str, right: str):
    """Null-safe equality of the seven line columns of two aliased DataFrames."""
    cond = None
    for c in model.LINE_COLUMNS:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def stream_dedupe_raw_rows(
    spark: SparkSession, stream: DataFrame, root: str, memory_hours: int = 720
) -> None:
    """Passes a raw row on unless the same line passed at most ``memory_hours`` earlier.

    Each epoch: copies inside one export batch are reduced to one (a grouped
    aggregation, so a line copied very often costs no more than one row);
    every line's batches in this epoch, a list bounded by the epoch's export
    batches, are walked in batch order from the line's last pass. The memory is
    the output itself: the rows that passed in earlier epochs within
    ``memory_hours`` of this one, so an epoch appends its passes and rewrites nothing.
    """
    commits = EpochCommits(spark, root)
    memory = F.expr(f"INTERVAL {memory_hours} HOURS")

    def body(batch: DataFrame, epoch: int, attempt: str) -> dict:
        per_batch = (
            batch.groupBy(*model.LINE_COLUMNS, "batch_id").agg(F.min("exported_at").alias("exported_at")).persist()
        )
        lines = per_batch.groupBy(*model.LINE_COLUMNS).agg(
            F.array_sort(F.collect_list(F.struct("batch_id", "exported_at"))).alias("arrivals")
        )
        earliest = per_batch.agg(F.min("exported_at")).first()[0]
        # An older pass can't hold back any arrival of this epoch.
        remembered = commits.read("passed_rows", model.RAW_SALES_SCHEMA).filter(
            F.col("exported_at") >= F.lit(earliest and earliest.isoformat()).cast("timestamp_ntz") - memory
        )
        state = remembered.groupBy(*model.LINE_COLUMNS).agg(F.max("exported_at").alias("last_passed"))
        joined = lines.alias("ln").join(state.alias("st"), _line_match("ln", "st"), "left")
        no_passes = F.array().cast("array<struct<batch_id:bigint,exported_at:timestamp_ntz>>")
        start = F.struct(F.col("st.last_passed").alias("last"), no_passes.alias("passed"))

        def step(acc, arrival):
            passes = acc["last"].isNull() | (arrival["exported_at"] > acc["last"] + memory)
            return F.when(
                passes,
                F.struct(arrival["exported_at"].alias("last"), F.array_append(acc["passed"], arrival).alias("passed")),
            ).otherwise(acc)

        walked = joined.select(
            *[F.col(f"ln.{c}").alias(c) for c in model.LINE_COLUMNS], F.aggregate("arrivals", start, step).alias("w")
        )
        passed = walked.select(
            *model.LINE_COLUMNS, F.explode("w.passed").alias("p")
        ).select(
            F.col("p.batch_id").alias("batch_id"),
            F.col("p.exported_at").alias("exported_at"),
            *model.LINE_COLUMNS,
        )
        commits.write(passed, "passed_rows", epoch, attempt)
        per_batch.unpersist()
        return {}

    run_to_end(stream.writeStream.foreachBatch(exactly_once(commits, body)), f"{root}/_checkpoint")


def passed_rows(spark: SparkSession, root: str) -> DataFrame:
    return EpochCommits(spark, root).read("passed_rows", model.RAW_SALES_SCHEMA).drop("epoch")
