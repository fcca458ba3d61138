"""The warehouse load: cleaning rules, rejects, audit laws, reruns and strict mode."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.cleaning import audit_counts, clean_sales, rejects
from salesmart.operators.quality import ValidationError
from salesmart.plans import etl
from salesmart.plans.star import classify
from salesmart.sources import warehouse as wh
from salesmart.sources.inputs import read_inputs
from tests import handmade
from tests.handmade import raw_row


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="salesmart-test-")


def test_cleaning_keeps_repeats_and_truncates(spark):
    rows = [raw_row("2024-01-05", 1, 1, 1, 0.5, None)] * 2 + [raw_row("2024-01-05", 1, 1, 1, float("nan"), 0.0)]
    clean = clean_sales(spark.createDataFrame(rows, model.RAW_SALES_SCHEMA)).collect()
    assert [(r.quantity, r.discount_pct) for r in clean] == [(0, None), (0, None)]


def test_first_failing_rule_wins(spark):
    rows = handmade.WORKED_ROWS + [
        raw_row("2023-02-30", 1, 1, 1, 1.0, 0.0),
        raw_row("2024-01-05", 1, 1, None, 1.0, 0.0),
        raw_row("2024-01-05", 7, 1, 1, 1.0, 0.0),
        raw_row("2024-01-05", 1, 1, 9, 1.0, 0.0),
        raw_row("2022-12-31", 1, 1, 1, 1.0, 0.0),
    ]
    tagged = [r[:8] + (f"R{i:02d}",) for i, r in enumerate(rows)]
    inputs = handmade.inputs(spark, raw=tagged)
    classified = classify(inputs.raw, etl.build_dimensions(spark, inputs))
    reasons = [r.reason for r in classified.orderBy("ref_number").collect()]
    assert reasons[:5] == [None] * 5
    assert reasons[5:] == [
        "null_key", "null_key", "null_key", "bad_quantity", "null_quantity", "unknown_product",
        "bad_date", "missing_rep", "unknown_store", "unknown_rep", "unknown_date",
    ]
    audit = audit_counts(classified).first().asDict()
    assert audit["raw_rows"] == audit["fact_rows"] + sum(audit[r] for r in model.REJECT_REASONS)
    assert audit["clean_rows"] == clean_sales(inputs.raw).count()


def test_null_discount_gives_null_revenue_but_profit(spark):
    inputs = handmade.inputs(spark, raw=[raw_row("2024-01-05", 1, 1, 1, 2.0, None)])
    root = fresh_root()
    etl.run_etl(spark, inputs, root)
    f = wh.read_facts(spark, root).first()
    assert f.net_revenue is None and f.gross_profit == D("12.00") and f.gross_revenue == D("20.00")


def test_run_etl_laws_and_rerun(spark, small):
    inputs = read_inputs(spark, small)
    root = fresh_root()
    first = etl.run_etl(spark, inputs, root).audit
    expected = audit_counts(classify(inputs.raw, etl.build_dimensions(spark, inputs))).first().asDict()
    assert first == expected
    facts = wh.read_facts(spark, root)
    rejected = spark.read.parquet(wh.table_dir(root, "rejects"))
    assert facts.count() + rejected.count() == inputs.raw.count()
    calendar_before = sorted(wh.read_table(spark, root, "dim_date").collect())
    etl.run_etl(spark, inputs, root)
    facts = wh.read_facts(spark, root)
    assert facts.count() == 2 * first["fact_rows"]
    assert facts.select("sale_id").distinct().count() == facts.count()
    assert sorted(wh.read_table(spark, root, "dim_date").collect()) == calendar_before


def test_strict_mode_writes_nothing(spark):
    root = fresh_root()
    with pytest.raises(ValidationError):
        etl.run_etl(spark, handmade.inputs(spark), root, strict=True)
    assert wh.try_read(spark, wh.table_dir(root, "fact_sales")) is None
    assert wh.try_read(spark, wh.table_dir(root, "rejects")) is None


def test_strict_mode_passes_clean_data(spark):
    stores = [s[:6] + ("Flagship",) + s[7:] for s in handmade.STORES]
    products = [p[:4] + ("Home",) + p[5:] for p in handmade.PRODUCTS]
    rows = handmade.WORKED_ROWS[:5]
    inputs = handmade.inputs(spark, raw=rows, stores=stores, products=products)
    audit = etl.run_etl(spark, inputs, fresh_root(), strict=True, created_at=dt.datetime(2024, 3, 1)).audit
    assert audit["fact_rows"] == 5


def test_product_upsert_replaces_changed_and_keeps_absent(spark):
    root = fresh_root()
    first = handmade.inputs(spark)
    etl.load_dimensions(spark, first, root)
    changed = [(2, dt.datetime(2024, 6, 1), "PRD-2", "Mat", "Home", None, "Brand", D("6.00"), D("25.00"), False)]
    etl.load_dimensions(spark, handmade.inputs(spark, products=changed), root)
    dim = {r.product_id: r for r in wh.read_table(spark, root, "dim_product").collect()}
    assert sorted(dim) == [1, 2, 3]
    assert dim[2].unit_price == D("25.00") and dim[2].is_active is False
    assert dim[3].is_active is True


def test_rejects_keep_raw_values(spark):
    inputs = handmade.inputs(spark)
    out = rejects(classify(inputs.raw, etl.build_dimensions(spark, inputs))).collect()
    assert len(out) == 6 and {r.reason for r in out} == {"null_key", "bad_quantity", "null_quantity", "unknown_product"}


def test_raw_rows_and_measures_do_not_move(spark):
    """However large Spark thinks the master data is, only the narrow facts are shuffled, once."""
    inputs = handmade.inputs(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = fresh_root()
        dims = etl.load_dimensions(spark, inputs, root)
        plan = classify(inputs.raw, dims)._jdf.queryExecution().executedPlan().toString()
        etl.run_etl(spark, inputs, root)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
    q, cents = F.col("quantity"), "decimal(14,2)"
    facts = wh.read_facts(spark, root)
    right = (F.col("gross_revenue") == (q * F.col("unit_price")).cast(cents)) & (F.col("gross_profit") == (q * (F.col("unit_price") - F.col("unit_cost"))).cast(cents))
    assert facts.count() == facts.filter(right).count() > 0
