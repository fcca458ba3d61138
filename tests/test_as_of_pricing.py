"""Sales priced at the product version in force at the end of the sale day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.plans.etl import build_dimensions
from salesmart.plans.facts import facts_priced_as_of_sale
from salesmart.plans.star import classify, loaded_facts
from salesmart.sources.inputs import read_inputs
from tests import handmade, oracle
from tests.handmade import raw_row

COLS = ["date_id", "product_id", "store_id", "rep_id", "transaction_ref", "quantity", "unit_price", "unit_cost",
        "discount_pct", "gross_revenue", "net_revenue", "gross_profit"]


def test_version_in_force_at_end_of_day(spark):
    versions = [
        (1, dt.datetime(2023, 6, 1, 9, 0), "PRD-1", "Lamp", "Home", "Lighting", "B", D("4.00"), D("10.00"), True),
        (1, dt.datetime(2023, 7, 15, 13, 0), "PRD-1", "Lamp", "Home", "Lighting", "B", D("5.00"), D("12.00"), True),
        (1, dt.datetime(2023, 9, 1, 0, 0), "PRD-1", "Lamp", "Home", "Lighting", "B", D("6.00"), D("15.00"), False),
    ]
    rows = [
        raw_row("2023-05-01", 1, 1, 1, 1.0, 0.0, ref="before-first"),
        raw_row("2023-07-14", 1, 1, 1, 1.0, 0.0, ref="old-version"),
        raw_row("2023-07-15", 1, 1, 1, 1.0, 0.0, ref="changed-that-day"),
        raw_row("2023-08-31", 1, 1, 1, 1.0, 0.0, ref="day-before-change"),
        raw_row("2023-09-01", 1, 1, 1, 1.0, 0.0, ref="midnight-change"),
    ]
    inputs = handmade.inputs(spark, raw=rows, products=versions)
    classified = classify(inputs.raw, build_dimensions(spark, inputs))
    got = {r.transaction_ref: r.unit_price for r in facts_priced_as_of_sale(classified, inputs.product_master).collect()}
    assert got == {
        "before-first": D("10.00"),
        "old-version": D("10.00"),
        "changed-that-day": D("12.00"),
        "day-before-change": D("12.00"),
        "midnight-change": D("15.00"),
    }


def test_matches_an_as_of_join(spark, small):
    inputs = read_inputs(spark, small)
    classified = classify(inputs.raw, build_dimensions(spark, inputs))
    got = facts_priced_as_of_sale(classified, inputs.product_master).select(COLS)
    con = oracle.duck(small)
    # Later versions win ties at the same time; repeated feed rows are copies of one version.
    statement = """
    WITH v AS (SELECT DISTINCT product_id, updated_at, unit_price, unit_cost FROM product_master),
    first_v AS (SELECT product_id, arg_min(unit_price, updated_at) AS p, arg_min(unit_cost, updated_at) AS c
                FROM v GROUP BY 1),
    f AS (SELECT *, CAST(sale_day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS day_end
          FROM classified WHERE reason IS NULL),
    j AS (SELECT f.*, v.unit_price AS vp, v.unit_cost AS vc FROM f ASOF LEFT JOIN v
          ON f.product_id = v.product_id AND f.day_end >= v.updated_at)
    SELECT date_id, j.product_id, store_id, rep_id, ref_number AS transaction_ref, clean_quantity AS quantity,
      coalesce(vp, first_v.p) AS unit_price, coalesce(vc, first_v.c) AS unit_cost, clean_discount AS discount_pct,
      CAST(CAST(clean_quantity AS DECIMAL(10,0)) * coalesce(vp, first_v.p) AS DECIMAL(14,2)) AS gross_revenue,
      CAST(round(CAST(clean_quantity AS DECIMAL(10,0)) * coalesce(vp, first_v.p) * (100 - clean_discount) * 0.01, 2) AS DECIMAL(14,2)) AS net_revenue,
      CAST(CAST(clean_quantity AS DECIMAL(10,0)) * (coalesce(vp, first_v.p) - coalesce(vc, first_v.c)) AS DECIMAL(14,2)) AS gross_profit
    FROM j JOIN first_v ON j.product_id = first_v.product_id
    """
    from salesmart.plans.sql import _HERE

    full = "WITH " + (_HERE / "star.sql").read_text() + ", " + statement.strip()[len("WITH "):]
    cols, want = oracle.run(con, full)
    assert cols == COLS
    assert oracle.multiset(got.collect()) == want


def test_single_version_products_price_as_today(spark, small):
    inputs = read_inputs(spark, small)
    classified = classify(inputs.raw, build_dimensions(spark, inputs))
    single = inputs.product_master.groupBy("product_id").agg(F.countDistinct("updated_at").alias("n")).filter("n = 1")
    asof = facts_priced_as_of_sale(classified, inputs.product_master).join(single, "product_id", "left_semi")
    today = loaded_facts(classified).join(single, "product_id", "left_semi")
    assert oracle.multiset(asof.select(COLS).collect()) == oracle.multiset(today.select(COLS).collect())
