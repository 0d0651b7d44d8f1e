"""Store offers: the supplier, order code, cost, retail and case pack of an item in a store.

An item can carry more than one offer in a store.  The report keeps the
smallest whole offer tuple, compared field by field with NULLs first, so
fields never mix across rows and the choice is the same however the rows
are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import Store
from shelfwise.functions.money import margin

ITEM_KEY = ["inv_pk", "inv_cpk"]

# Offer fields in comparison order, with their inventory columns.
OFFER_FIELDS: tuple[tuple[str, str], ...] = (
    ("supplier", "ven_companyname"),
    ("order_code", "ord_supplierstocknumber"),
    ("cost", "inv_lastcost"),
    ("retail", "sib_baseprice"),
    ("unit", "ord_quantityinorderunit"),
)
OFFER_NAMES = [name for name, _ in OFFER_FIELDS]


def offer_struct() -> Column:
    return F.struct(*[F.col(src).alias(name) for name, src in OFFER_FIELDS])


def store_offer_blocks(inventory: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """One row per item key with the chosen offer of every store as a struct column.

    A single aggregation lays all stores side by side (a pivot with the
    store keys given up front), instead of one self-join per store.
    """
    keys = [s.key for s in stores]
    offer = offer_struct()
    return (
        inventory.where(F.col("inv_sto_fk").isin(keys))
        .groupBy(*ITEM_KEY)
        .agg(*[F.min(F.when(F.col("inv_sto_fk") == s.key, offer)).alias(s.prefix) for s in stores])
    )


def distinct_offers(inventory: DataFrame) -> DataFrame:
    """Distinct (item key, store, offer tuple) rows; exact repeats collapse."""
    return inventory.select(*ITEM_KEY, "inv_sto_fk", *[F.col(src).alias(n) for n, src in OFFER_FIELDS]).distinct()


def offers_long(inventory: DataFrame) -> DataFrame:
    """One row per (item key, store) with the chosen offer, its margin and the number of distinct offers.

    Distinct tuples first (partial aggregation drops repeats before the
    shuffle), then choose and count per item and store.
    """
    offers = distinct_offers(inventory)
    chosen = (
        offers.groupBy(*ITEM_KEY, "inv_sto_fk")
        .agg(F.min(F.struct(*OFFER_NAMES)).alias("o"), F.count(F.lit(1)).alias("n_offers"))
    )
    return chosen.select(
        *ITEM_KEY,
        "inv_sto_fk",
        *[F.col(f"o.{n}").alias(n) for n in OFFER_NAMES],
        margin(F.col("o.cost"), F.col("o.retail")).alias("margin"),
        "n_offers",
    )
