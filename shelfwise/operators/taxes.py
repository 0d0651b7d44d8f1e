"""Tax codes per item and store, and the tax status text the report prints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import Store
from shelfwise.functions.tax import tax_status


def store_tax_codes(tax_links: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """One row per linked item key with the set of its non-NULL codes in every store.

    The sets are bounded by the number of distinct tax codes, and repeats are
    dropped map-side before the shuffle.
    """
    keys = [s.key for s in stores]
    code = F.col("ilt_tax_fk")
    return (
        tax_links.where(F.col("ilt_sto_fk").isin(keys))
        .groupBy(F.col("ilt_inv_fk").alias("inv_pk"), F.col("ilt_inv_cfk").alias("inv_cpk"))
        .agg(*[F.collect_set(F.when(F.col("ilt_sto_fk") == s.key, code)).alias(f"{s.prefix}_codes") for s in stores])
    )


def store_tax_text(tax_links: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """One row per linked item key with the tax status text of every store."""
    codes = store_tax_codes(tax_links, stores)
    return codes.select(
        "inv_pk",
        "inv_cpk",
        *[tax_status(F.col(f"{s.prefix}_codes"), s.labels()).alias(f"{s.prefix}_tax") for s in stores],
    )
