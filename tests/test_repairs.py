"""Resetting and repairing a warehouse, and rows whose master data arrives after them.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from salesmart import model
from salesmart.plans import etl
from salesmart.plans.star import build_dimensions
from salesmart.sources import warehouse as wh
from tests import handmade
from tests.handmade import raw_row

STORED = [c for c in model.FACT_COLUMNS if c not in ("sale_id", "created_at")]


def test_reset_empties_every_table_and_a_reload_fills_it_once(spark, tmp_path):
    root, inputs = str(tmp_path), handmade.inputs(spark)
    etl.run_etl(spark, inputs, root)
    before = {t: wh.read_table(spark, root, t) for t in model.STAR_SCHEMAS}
    types = {t: df.dtypes for t, df in before.items()}
    rows = {t: sorted(df.select([c for c in df.columns if c not in ("sale_id", "created_at")]).collect(), key=repr) for t, df in before.items()}
    wh.reset_star_tables(spark, root)
    for t in model.STAR_SCHEMAS:
        empty = wh.read_table(spark, root, t)
        assert empty.isEmpty() and empty.dtypes == types[t]
    etl.run_etl(spark, inputs, root)
    for t in model.STAR_SCHEMAS:
        df = wh.read_table(spark, root, t)
        again = df.select([c for c in df.columns if c not in ("sale_id", "created_at")])
        assert sorted(again.collect(), key=repr) == rows[t]


def test_reloading_a_month_leaves_the_others_alone(spark, tmp_path):
    root, inputs = str(tmp_path), handmade.inputs(spark)
    etl.run_etl(spark, inputs, root)
    etl.run_etl(spark, inputs, root)
    others = "date_id NOT BETWEEN 20240201 AND 20240229"
    kept = sorted(wh.read_facts(spark, root).filter(others).collect())
    for _ in range(2):
        etl.reload_month(spark, inputs, root, 2024, 2)
        facts = wh.read_facts(spark, root)
        assert sorted(facts.filter(others).collect()) == kept and len(kept) == 4
        assert sorted(r.date_id for r in facts.filter(f"NOT ({others})").collect()) == [20240210, 20240229, 20240229]
        assert facts.select("sale_id").distinct().count() == facts.count() == 7


def test_a_month_that_is_empty_now_loses_its_old_facts(spark, tmp_path):
    root = str(tmp_path)
    etl.run_etl(spark, handmade.inputs(spark), root)
    etl.reload_month(spark, handmade.inputs(spark, raw=handmade.WORKED_ROWS[:1]), root, 2024, 2)
    assert sorted(r.date_id for r in wh.read_facts(spark, root).collect()) == [20231115, 20231231]


def test_reloading_a_month_parses_only_its_own_rows(spark, tmp_path, monkeypatch):
    root, inputs, written = str(tmp_path), handmade.inputs(spark), []
    monkeypatch.setattr(wh, "append_facts", lambda facts, *_, **__: written.append(facts))
    etl.reload_month(spark, inputs, root, 2024, 2)
    text = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("RLIKE(") == 1 and "StartsWith(trim(sale_date" in text


def test_a_sale_day_with_spaces_or_a_time_belongs_to_its_month(spark, tmp_path):
    days = ["  2024-02-29 23:59:59 ", "2024-02-01", "2024-02-30", "2024-2-03", "2024-03-01 00:00:00", "2023-02-01"]
    root, inputs = str(tmp_path), handmade.inputs(spark, raw=[raw_row(d, 1, 1, 1, 1.0, 0.0, "T") for d in days])
    etl.reload_month(spark, inputs, root, 2024, 2)
    assert sorted(r.date_id for r in wh.read_facts(spark, root).collect()) == [20240201, 20240229]


def _late_master_data(spark):
    """Three nights; product 1 changes its price, store 2 opens and rep 2 starts between them."""
    nights = [dt.datetime(2024, 3, d, 2) for d in (1, 2, 3)]
    first = handmade.PRODUCTS[0]
    dearer = (1, dt.datetime(2024, 3, 2, 2), *first[2:7], D("5.00"), D("12.00"), True)
    new = (4, dt.datetime(2024, 3, 2, 3), "PRD-4", "Cup", "Home", None, "Brand", D("1.00"), D("3.00"), True)
    stores = [handmade.STORES[0], handmade.STORES[1][:7] + (dt.date(2024, 3, 2), True)]
    reps = [handmade.REPS[0], handmade.REPS[1][:4] + (dt.date(2024, 3, 3), D("0.00"), True)]
    raw = [raw_row("2024-02-28", 1, 1, 1, 1.0, 0.0, f"A{n}", n, t) for n, t in enumerate(nights)]
    raw += [raw_row("2024-02-28", 2, 4, 2, 2.0, 0.0, f"B{n}", n, t) for n, t in enumerate(nights)]
    raw += [raw_row("2024-02-28", 2, 1, 2, 1.0, 0.0, f"C{n}", n, t) for n, t in enumerate(nights)]
    raw += [raw_row("2024-02-28", 1, 99, 1, 1.0, 0.0, "D0", 0, nights[0])]
    return handmade.inputs(spark, raw=raw, stores=stores, reps=reps, products=[first, dearer, dearer, new])
