"""Approximate views against exact counts, within their stated error."""

import math

from pyspark.sql import functions as F

from shelfwise.functions.codes import blank
from shelfwise.plans.approx import (
    approx_distinct_codes_by_department,
    approx_margin_quantiles,
    approx_top_suppliers,
    sample_items_by_department,
)
from shelfwise.plans.report import item_report
from shelfwise.plans.stores import store_rows
from shelfwise.sources.catalog import load_catalog


def test_distinct_estimates_within_five_percent(spark, data_dir):
    inv = load_catalog(spark, f"{data_dir}/sf0.01").inventory
    exact = inv.groupBy(blank("dpt_name").alias("department"), "inv_sto_fk").agg(
        F.count_distinct(F.when(F.col("inv_scancode") != "", F.col("inv_scancode"))).alias("codes"),
        F.count_distinct("inv_pk", "inv_cpk").alias("items"),
    )
    got = approx_distinct_codes_by_department(inv).join(exact, ["department", "inv_sto_fk"], "full").collect()
    assert len(got) == exact.count()
    for r in got:
        for est, true in ((r.approx_codes, r.codes), (r.approx_items, r.items)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_margin_quantiles_rank_error(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/sf0.01")
    report = item_report(cat.inventory, cat.tax_links, cat.family_lines)
    approx = {(r.store, r.sub_dept): r for r in approx_margin_quantiles(report).collect()}
    margins = {}
    for r in store_rows(report.select("sub_dept", "ab_margin", "vic_margin", "ptc_margin"), ["margin"]).collect():
        if r.margin is not None:
            margins.setdefault((r.store, r.sub_dept), []).append(r.margin)
    assert set(approx) == set(margins)
    for key, values in margins.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.n_priced == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_top_suppliers(spark, data_dir):
    inv = load_catalog(spark, f"{data_dir}/sf0.01").inventory
    counts = {r.s: r.n for r in inv.where("ven_companyname IS NOT NULL").groupBy(F.col("ven_companyname").alias("s")).agg(F.count("*").alias("n")).collect()}
    total = inv.count()
    top = {r.supplier: r.approx_rows for r in approx_top_suppliers(inv, 20).collect()}
    assert len(top) == 20
    kth = sorted(counts.values(), reverse=True)[19]
    for s, n in top.items():
        assert abs(n - counts[s]) <= 0.001 * total
    for s, n in counts.items():
        if n > kth + 0.002 * total:
            assert s in top


def test_sample_is_reproducible_and_near_fraction(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/sf0.01")
    report = item_report(cat.inventory, cat.tax_links, cat.family_lines)
    a = sample_items_by_department(report, 0.1, seed=3)
    b = sample_items_by_department(report.repartition(7), 0.1, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    per_dept = {r.department: r.n for r in report.groupBy("department").agg(F.count("*").alias("n")).collect()}
    kept = {r.department: r.n for r in a.groupBy("department").agg(F.count("*").alias("n")).collect()}
    for dept, n in per_dept.items():
        sd = math.sqrt(n * 0.1 * 0.9)
        assert abs(kept.get(dept, 0) - 0.1 * n) <= 4 * sd + 1
