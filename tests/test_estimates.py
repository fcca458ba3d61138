"""Sketch estimates against exact answers, and store networks against a union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.sketches import heavy_hitters
from salesmart.plans import estimates
from salesmart.plans.reports import facts_by_day
from salesmart.plans.star import star_from_raw
from salesmart.sources.inputs import read_inputs
from tests import handmade


def test_distinct_transactions_within_five_percent(spark, medium):
    star = star_from_raw(spark, read_inputs(spark, medium))
    est = estimates.approx_distinct_transactions(star)
    exact = (
        facts_by_day(star, "fiscal_year", "month_number")
        .groupBy("store_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("month_number").cast("int").alias("month_number"))
        .agg(F.countDistinct("transaction_ref").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    j = est.join(exact, ["store_id", "fiscal_year", "month_number"], "full")
    assert j.filter(F.col("lines") != F.col("n")).count() == 0
    assert j.filter(F.abs(F.col("transactions_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_quantiles_within_one_percent_of_rank(spark, medium):
    star = star_from_raw(spark, read_inputs(spark, medium))
    q = {r.category: r for r in estimates.approx_line_revenue_quantiles(star).collect()}
    facts = star.fact_sales.filter(F.col("net_revenue").isNotNull()).join(star.dim_product.select("product_id", "category"), "product_id")
    values = {}
    for r in facts.select("category", "net_revenue").collect():
        values.setdefault(r.category, []).append(r.net_revenue)
    assert set(q) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[cat].lines == n
        for est, p in ((q[cat].p50, 0.5), (q[cat].p90, 0.9)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_guarantee(spark, medium):
    star = star_from_raw(spark, read_inputs(spark, medium))
    got = {r.product_id: r.units_estimate for r in estimates.approx_top_products(star).collect()}
    units = {r.product_id: r.u for r in star.fact_sales.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    for pid, u in units.items():
        if u >= 0.005 * total:
            assert pid in got
        if u < 0.004 * total:
            assert pid not in got
    for pid, e in got.items():
        assert abs(e - units[pid]) <= 0.001 * total


def test_heavy_hitters_with_tiny_summaries_stay_within_bound(spark):
    rows = [(i % 7 if i % 3 else i, 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "item long, w double").repartition(4)
    got = {r.item: r.weight_estimate for r in heavy_hitters(df, "item", "w", 0.05, k=20).collect()}
    exact = {}
    for item, w in rows:
        exact[item] = exact.get(item, 0) + w
    for item, est in got.items():
        assert exact[item] - 3000 / 21 <= est <= exact[item]
    assert all(item in got for item, w in exact.items() if w >= 0.05 * 3000 + 3000 / 21)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark, small):
    star = star_from_raw(spark, read_inputs(spark, small))
    got = {r.store_id: (r.component_id, r.component_size) for r in estimates.rep_store_components(star).collect()}
    sold = {(r.rep_id, r.store_id) for r in star.fact_sales.select("rep_id", "store_id").distinct().collect()}
    nodes = {s for _, s in sold}
    home = {r.rep_id: r.store_id for r in star.dim_sales_rep.collect()}
    edges = [(("rep", r), ("store", s)) for r, s in sold]
    edges += [(("rep", r), ("store", home[r])) for r, _ in sold if home.get(r) in nodes]
    roots = _union_find(edges)
    groups = {}
    for s in nodes:
        groups.setdefault(roots[("store", s)], []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    assert got == want


def test_components_on_a_chain(spark):
    # Reps 1-3 chain stores 1-2-3-4; rep 4 sells only at store 9; rep 5's home store 5 never sells.
    rows = [handmade.raw_row("2024-01-05", s, 1, r, 1.0, 0.0) for r, s in [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 9), (5, 4)]]
    stores = [(i, f"S{i}", f"S{i}", "c", "p", "North", "Standard", None, True) for i in (1, 2, 3, 4, 5, 9)]
    reps = [(1, "R1", "a", 1, None, None, True), (2, "R2", "b", 2, None, None, True), (3, "R3", "c", 3, None, None, True),
            (4, "R4", "d", 9, None, None, True), (5, "R5", "e", 5, None, None, True)]
    star = star_from_raw(spark, handmade.inputs(spark, raw=rows, stores=stores, reps=reps))
    got = {r.store_id: (r.component_id, r.component_size) for r in estimates.rep_store_components(star).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 9: (9, 1)}
