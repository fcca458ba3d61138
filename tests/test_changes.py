"""Change reports, name comparison and forecasts against plain computations, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.similarity import similar_names
from salesmart.plans.star import star_from_raw
from tests import handmade
from tests.handmade import raw_row


@pytest.fixture(scope="module")
def star(spark):
    rng = random.Random(3)
    rows = [raw_row(f"{2023 + i % 2}-{rng.randrange(1, 13):02d}-1{i % 3}", 1 + i % 3, 1 + (i % 5) % 3, 1, float(rng.randrange(1, 9)), rng.choice([0.0, 5.0, 12.5, None]), ref=rng.choice([None, "A", "B"])) for i in range(200)]
    rows = [r for r in rows if not (r[4] == 3 and r[2].startswith("2024"))]
    return star_from_raw(spark, handmade.inputs(spark, raw=rows * 2))


def test_revenue_periods_cover_all_months(spark, small):
    found = jobs.store_revenue_breaks(spark, small).orderBy("store_id", "first_month").collect()
    months = lambda d: d.year * 12 + d.month
    for before, after in zip(found, found[1:], strict=False):
        if before.store_id == after.store_id:
            assert months(after.first_month) == months(before.last_month) + 1
            assert after.change == pytest.approx(after.mean_share - before.mean_share)
        else:
            assert before.last_month == dt.date(2024, 12, 1) and after.first_month == dt.date(2023, 1, 1) and after.change is None


def test_similar_names_equal_comparing_all(spark):
    rng = random.Random(9)
    names = [None, "", "  ", "ab", "AB ", "Çay Evi", "cay evi", "ÇAY  evi"]
    for _ in range(40):
        name = " ".join(rng.choice(["north", "market", "harbour", "store", "outlet", "garden", "lamp"]) for _ in range(3))
        names += [name, name[:-1] + rng.choice("xyz"), name.upper().replace(" ", "  ")]
    plain = [" ".join((n or "").lower().split()) for n in names]
    grams = [{n[i : i + 3] for i in range(max(1, len(n) - 2))} for n in plain]
    expected = {}
    for i, j in combinations(range(len(names)), 2):
        if plain[i] and plain[j] and (s := len(grams[i] & grams[j]) / len(grams[i] | grams[j])) >= 0.7:
            expected[i, j] = s
    found = similar_names(spark.createDataFrame(list(enumerate(names)), "id int, name string"), "id", "name").collect()
    assert {(r.id_a, r.id_b): r.similarity for r in found} == expected and len(found) == len(expected) > 100


def test_forecasts_add_up_and_beat_last_year(spark, medium):
    found = jobs.revenue_forecast_by_level(spark, medium).collect()
    by = defaultdict(float)
    for r in found:
        assert r.forecast_revenue >= 0
        by[r.level, r.region, r.month_number] += r.forecast_revenue
    for month in (10, 11, 12):
        regions = {k[1]: v for k, v in by.items() if k[0] == "region" and k[2] == month}
        assert regions == {region: pytest.approx(by["store", region, month], abs=0.01) for region in regions}
        assert by["total", None, month] == pytest.approx(sum(regions.values()), abs=0.01)
    sold = jobs.load_star(spark, medium).fact_sales.groupBy("store_id", "sale_month").agg(F.sum("net_revenue").cast("double").alias("r")).collect()
    sold = defaultdict(float, {(r.store_id, r.sale_month): r.r for r in sold})
    ours = last_year = 0.0
    for r in found:
        if r.level == "store":
            now, then = (sum(sold[r.store_id, y * 100 + m] for m in range(1, 10)) for y in (2024, 2023))
            actual = sold[r.store_id, 202400 + r.month_number]
            ours += abs(r.forecast_revenue - actual)
            last_year += abs(sold[r.store_id, 202300 + r.month_number] * (now / then if then else 1) - actual)
    assert ours <= last_year


def test_similar_names_rules_pairs_out_as_they_meet(spark):
    """Names of one kind and size, but of different makers: many share a rare run, none are alike."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefgh", k=12)) + " kettle" for _ in range(500)]
    found = similar_names(spark.createDataFrame(list(enumerate(names)), "id int, name string"), "id", "name")
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line and "gram#" in line and "name#" in line)
    assert "bit_count" in join and "REPARTITION_BY_NUM" in plan
