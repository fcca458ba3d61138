"""Physical plans: no Python evaluation or cartesian products, and pruned raw scans."""

from __future__ import annotations

import re

import pytest

from salesmart import jobs

REPORTS = ["monthly_trend", "regional_ranking", "category_rollup", "store_mom_growth", "rep_quota_attainment",
           "top_bottom_products", "key_insights", "transaction_totals", "store_month_gap_report"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_pair_enumeration(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def _read_schemas(text: str, marker: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in text.splitlines() if marker in line and "ReadSchema" in line]


def test_raw_scan_reads_only_needed_columns(spark, small):
    schemas = _read_schemas(plan(jobs.unknown_product_rows(spark, small)), "raw_sale_rows")
    assert schemas
    for schema in schemas:
        assert "exported_at" not in schema and "batch_id" not in schema and "ref_number" not in schema


def test_report_reads_only_needed_fact_columns(spark, small):
    schemas = _read_schemas(plan(jobs.monthly_trend(spark, small)), "net_revenue#")
    assert schemas == ["struct<date_id:int,quantity:int,net_revenue:decimal(14,2),gross_profit:decimal(14,2)>"]


def test_date_filter_reaches_the_fact_scan(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from salesmart.plans import etl
    from salesmart.sources import warehouse as wh
    from salesmart.sources.inputs import read_inputs

    root = str(tmp_path / "wh")
    etl.run_etl(spark, read_inputs(spark, small), root)
    facts = wh.read_facts(spark, root).filter(F.col("date_id") >= 20241201).select("net_revenue")
    text = plan(facts)
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id,20241201)]" in text
    assert "ReadSchema: struct<date_id:int,net_revenue:decimal(14,2)>" in text


def test_product_history_is_not_sent_out_with_each_step(spark, small):
    from salesmart.plans.star import build_dimensions, classify_as_known
    from salesmart.sources.inputs import read_inputs

    inputs = read_inputs(spark, small)
    text = plan(classify_as_known(inputs.raw, build_dimensions(spark, inputs), inputs.product_master))
    assert "ShuffledHashJoin [product_id#" in text and "BroadcastHashJoin [product_id#" not in text


def test_daily_summary_keeps_no_sums_for_each_transaction(spark, small):
    from salesmart.plans import reports

    grouped = re.findall(r"keys=\[([^\]]*)\], functions=\[(.*)", plan(reports.daily_store_summary(jobs.load_star(spark, small))))
    by_transaction = [functions for keys, functions in grouped if "transaction_ref" in keys]
    assert by_transaction and not any("sum(" in functions for functions in by_transaction)


def test_csv_rows_are_parsed_once(spark, tmp_path):
    from salesmart.sources.inputs import read_raw_sales_csv

    (tmp_path / "sales.csv").write_text("batch_id,store_id\n1,2\n")  # made up for this test
    assert plan(read_raw_sales_csv(spark, str(tmp_path))).count("FileScan csv") == 1


def test_merging_master_data_sends_none_through_the_driver(spark, small, tmp_path, monkeypatch):
    from salesmart.plans.etl import load_products
    from salesmart.sources import warehouse as wh
    from salesmart.sources.inputs import read_input

    feed, written = read_input(spark, small, "product_master"), []
    load_products(spark, feed, str(tmp_path))
    monkeypatch.setattr(wh, "write_snapshot", lambda df, *_: written.append(plan(df)))
    load_products(spark, feed, str(tmp_path))
    assert len(written) == 1 and "BroadcastExchange" not in written[0]


def test_quota_risk_sums_the_facts_once(spark, small):
    assert "FileScan" not in plan(jobs.quota_risk_scores(spark, small))


def test_facts_are_ordered_by_nothing_but_their_month(spark, tmp_path, monkeypatch):
    from salesmart.plans import etl
    from salesmart.sources import warehouse as wh
    from tests import handmade

    written, append = {}, wh.append_rows

    def noted(df, root, name, *rest):
        written[name] = plan(df)
        append(df, root, name, *rest)

    monkeypatch.setattr(wh, "append_rows", noted)
    etl.run_etl(spark, handmade.inputs(spark), str(tmp_path))
    assert "Exchange" in written["fact_sales"] and "Sort " not in written["fact_sales"]


def test_key_insights_read_the_facts_twice(spark, small, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    star, scans, checkpoint = jobs.load_star(spark, small), [], DataFrame.checkpoint

    def noted(df, eager=True):
        scans.append(plan(df).count("FileScan"))
        return checkpoint(df, eager)

    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    from salesmart.plans import reports

    left = _read_schemas(plan(reports.key_insights(star)), "net_revenue#")
    assert sum(scans) + len(left) == 2
