"""The six reports on eleven hand-worked rows, in their documented order."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from salesmart import model
from salesmart.plans import reports
from salesmart.plans.star import star_from_raw
from tests import handmade


@pytest.fixture(scope="module")
def star(spark):
    return star_from_raw(spark, handmade.inputs(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_trend(star):
    assert rows(reports.monthly_trend(star)) == [
        (2023, "November", 11, 1, 11, D("110.00"), D("66.00"), D("60.00")),
        (2023, "December", 12, 1, 10, D("100.00"), D("60.00"), D("60.00")),
        (2024, "February", 2, 3, 21, D("391.01"), D("301.61"), D("77.14")),
    ]


def test_regional_ranking_breaks_running_total_ties_by_region(star):
    assert rows(reports.regional_ranking(star)) == [
        ("North", D("300.00"), 26, 1, D("49.92"), D("300.00")),
        ("South", D("300.00"), 15, 1, D("49.92"), D("600.00")),
        ("Online", D("1.01"), 1, 3, D("0.17"), D("601.01")),
    ]


def test_category_rollup_labels_and_order(star):
    a, s = model.ALL_CATEGORIES, model.ALL_SUBCATEGORIES
    assert rows(reports.category_rollup(star)) == [
        ("Home", "Lighting", D("210.00"), 21, D("126.00"), D("10.00")),
        ("Home", s, D("390.00"), 20, D("300.00"), D("20.00")),
        ("Home", s, D("600.00"), 41, D("426.00"), D("15.00")),
        ("Office", "Writing", D("1.01"), 1, D("1.61"), D("2.01")),
        ("Office", s, D("1.01"), 1, D("1.61"), D("2.01")),
        (a, s, D("601.01"), 42, D("427.61"), D("12.40")),
    ]


def test_store_mom_growth_skips_months_without_sales(star):
    assert rows(reports.store_mom_growth(star)) == [
        ("Harbour", 2023, 11, D("110.00"), None, None, D("110.00")),
        ("Harbour", 2023, 12, D("100.00"), D("110.00"), D("-9.09"), D("105.00")),
        ("Harbour", 2024, 2, D("90.00"), D("100.00"), D("-10.00"), D("100.00")),
        ("Market", 2024, 2, D("300.00"), None, None, D("300.00")),
        ("Web", 2024, 2, D("1.01"), None, None, D("1.01")),
    ]


def test_rep_quota_attainment_bands(star):
    got = [r[1:] for r in rows(reports.rep_quota_attainment(star))]
    assert got == [
        ("A", "Harbour", 2023, 11, D("100.00"), D("110.00"), D("10.00"), D("110.0"), 1, model.QUOTA_EXCEEDED),
        ("A", "Harbour", 2023, 12, D("100.00"), D("100.00"), D("0.00"), D("100.0"), 1, model.QUOTA_MET),
        ("B", "Market", 2024, 2, D("0.00"), D("300.00"), D("300.00"), None, 1, model.QUOTA_EXCEEDED),
        ("A", "Harbour", 2024, 2, D("100.00"), D("90.00"), D("-10.00"), D("90.0"), 2, model.QUOTA_NEAR),
        ("A", "Web", 2024, 2, D("100.00"), D("1.01"), D("-98.99"), D("1.0"), 3, model.QUOTA_BELOW),
    ]


def test_top_bottom_products_puts_every_product_in_both_tiers(star):
    got = [(r.tier, r.product_name, r.net_revenue, r.revenue_rank) for r in reports.top_bottom_products(star).collect()]
    tiers = [
        ("Mat", D("390.00"), 1),
        ("Lamp", D("210.00"), 2),
        ("Pencil", D("1.01"), 3),
    ]
    assert got == [("Bottom 10", *t) for t in tiers] + [("Top 10", *t) for t in tiers]


def test_quota_labels_are_exact_text():
    assert model.QUOTA_NEAR == "⚠️  Near Quota"
    assert model.QUOTA_EXCEEDED == "\U0001f3c6 Exceeded"
    assert model.QUOTA_MET == "✅ Met Quota"
    assert model.QUOTA_BELOW == "\U0001f534 Below Quota"
