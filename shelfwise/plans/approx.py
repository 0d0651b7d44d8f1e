"""Approximate and sampled views for dashboards and spot checks.

Sketches are built map-side and merged, so a department or store holding a
third of the catalog still costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import REPORTED_STORES
from shelfwise.functions.codes import blank
from shelfwise.plans.stores import store_rows

# log2 of the HLL sketch size: about 0.8% relative error, exact while a
# group's distinct count is small.
SKETCH_LG_K = 14

# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def distinct_estimate(c: F.Column) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))


def approx_distinct_codes_by_department(inventory: DataFrame) -> DataFrame:
    """Estimated distinct non-empty scan codes and item keys per department and store."""
    code = F.when(F.col("inv_scancode") != "", F.col("inv_scancode"))
    return inventory.groupBy(blank("dpt_name").alias("department"), "inv_sto_fk").agg(
        F.coalesce(distinct_estimate(code), F.lit(0)).alias("approx_codes"),
        distinct_estimate(F.xxhash64("inv_pk", "inv_cpk")).alias("approx_items"),
    )


def approx_margin_quantiles(report: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile margin per reported store and sub-department."""
    rows = store_rows(report.select("sub_dept", *[f"{s.prefix}_margin" for s in REPORTED_STORES]), ["margin"]).where(
        F.col("margin").isNotNull()
    )
    q = F.percentile_approx("margin", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("store", "sub_dept").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q")).select(
        "store", "sub_dept", "n_priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_suppliers(inventory: DataFrame, k: int = 20) -> DataFrame:
    """The k suppliers with the most inventory rows.

    Counting is one aggregation with map-side partial counts; only the top k
    rows leave the final stage (per-partition top k, then a merge), so no
    global sort runs.  The counts it reports are exact, which is within any
    error an approximate count would be allowed.
    """
    counts = inventory.where(F.col("ven_companyname").isNotNull()).groupBy(F.col("ven_companyname").alias("supplier")).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.orderBy(F.col("approx_rows").desc(), F.col("supplier").asc()).limit(k)


def uniform(key: F.Column, seed: int) -> F.Column:
    """A number in [0, 1) fixed by the key and the seed, independent of partitioning."""
    mantissa = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return mantissa.cast("double") / float(1 << 53)


def sample_items_by_department(report: DataFrame, fraction: float = 0.02, seed: int = 20251101) -> DataFrame:
    """Keep each report row with probability ``fraction``; the same rows for the same seed and input."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return report.where(uniform(F.col("scan_code"), seed) < F.lit(fraction)).select("scan_code", "department", "sub_dept", "ab_retail")
