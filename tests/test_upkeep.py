"""The store summary after changes, and master data that arrives out of order; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.plans import etl
from salesmart.session import new_run_dir
from salesmart.sources import warehouse as wh
from tests import handmade
from tests.handmade import raw_row


def _recount(spark, root):
    month = F.col("sale_month")
    return sorted(
        map(
            tuple,
            wh.read_loads(spark, root, "fact_sales")
            .groupBy("store_id", (month / 100).cast("int"), month % 100)
            .agg(F.count(F.lit(1)), F.countDistinct("transaction_ref"), F.sum("quantity"), F.sum("net_revenue"), F.sum("gross_profit"))
            .collect(),
        )
    )


def test_older_feed_brings_no_old_prices_back(spark):
    root = new_run_dir(spark, "test-feeds")
    lamp = handmade.PRODUCTS[0]
    versions = [(1, dt.datetime(2024, month, 1), *lamp[2:8], D(f"{month}.00"), None) for month in (1, 2, 3)]
    for feed, price in (([versions[1]], 2), ([versions[0], handmade.PRODUCTS[1]], 2), ([versions[2]], 3), (versions[:2], 3)):
        etl.load_dimensions(spark, handmade.inputs(spark, products=feed), root)
        stored = {r.product_id: r.unit_price for r in wh.read_table(spark, root, "dim_product").collect()}
        assert stored[1] == price
    assert stored == {1: 3, 2: 20}


@pytest.mark.parametrize("header, quotas", [("rep_id,rep_code,rep_name,store_id", [0, 0]), ("Monthly_Quota , rep_id,other", [None, D("7.50")])])
def test_missing_columns_take_their_defaults(spark, tmp_path, header, quotas):
    lines = {4: ["1,REP-1, A ,1", "2,REP-2,\"B,\"\"b\"\"\",\\N"], 3: ["\\N,1,x", "7.5,2,"]}[header.count(",") + 1]
    (tmp_path / "reps.csv").write_text("\n".join([header, *lines]) + "\n")
    root = new_run_dir(spark, "test-reps")
    etl.load_master_file(spark, str(tmp_path / "reps.csv"), root, "dim_sales_rep")
    reps = wh.read_table(spark, root, "dim_sales_rep").orderBy("rep_id").collect()
    assert [r.monthly_quota for r in reps] == quotas and all(r.is_active for r in reps)
    assert [r.rep_name for r in reps] == ([" A ", 'B,"b"'] if "rep_name" in header else [None, None])
