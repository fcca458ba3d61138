"""Ranks and running totals over ranges of values equal those of one window over all rows."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators import ranking

SCHEMA = "id int, month int, amount decimal(24,2)"


@pytest.fixture()
def many_ranges(spark):
    """Keeps Spark from merging the small ranges of a test into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("nulls", [0, 30, 200])
def test_ranks_over_ranges(spark, many_ranges, nulls):
    rng = random.Random(nulls)
    rows = [(i, rng.randrange(3), None if i < nulls else D(rng.randrange(-20, 60))) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = ranking.with_ranks(df, "amount", "rank", running="total", tiebreak="id")
    want = df.select("*", ranking.global_rank("amount").alias("rank"), ranking.running_total("amount", F.col("id")).alias("total"))
    assert got.columns == want.columns and sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    monthly = ranking.with_ranks(df, "amount", "rank", ["month"]).select(*df.columns, "rank")
    expected = df.select("*", ranking.rank_within("amount", ["month"]).alias("rank"))
    assert sorted(monthly.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_no_rows(spark):
    assert ranking.with_ranks(spark.createDataFrame([], SCHEMA), "amount", "rank", running="total", tiebreak="id").isEmpty()
