"""Basket reports against plain counting, on rows that are made up for the test."""

from __future__ import annotations

import math
import random

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from tests.handmade import raw_row


@pytest.fixture(scope="module")
def shopping():
    """Baskets of up to six products; some products go together, and some lines repeat."""
    rng = random.Random(6)
    rows = []
    for i in range(120):
        chosen = set(rng.sample(range(1, 8), rng.randrange(1, 5))) | (set() if i % 3 else {2, 4, 5, 6})
        for product in [*sorted(chosen), min(chosen)]:
            rows.append(raw_row(f"2024-02-{1 + i % 28:02d}", 1 + i % 2, product, 1, 1.0, 0.0, ref=f"TXN-{i // 4}"))
    return [*rows, *[raw_row("2024-02-01", 1, p, 1, 1.0, 0.0, ref=None) for p in (1, 2, 3)] * 20]


def test_transactions_of_periods_are_near_the_exact_count(spark, medium):
    star = jobs.load_star(spark, medium)
    days = lambda a, b: f"date_id between {a:%Y%m%d} and {b:%Y%m%d}"
    found = jobs.transactions_in_any_period(spark, medium).collect()
    assert len(found) > 15
    facts = star.fact_sales.join(star.dim_store.select("store_id", "region"), "store_id").cache()
    for first, last in {(r.first_day, r.last_day) for r in found}:
        exact = {r.region: r.n for r in facts.filter(days(first, last)).groupBy("region").agg(F.countDistinct("transaction_ref").alias("n")).collect()}
        got = {r.region: r.transactions_estimate for r in found if (r.first_day, r.last_day) == (first, last)}
        assert got == {region: pytest.approx(n, rel=0.02) for region, n in exact.items() if n}

