"""Item groups: items tied together by 'Linked Item' notes or by shared codes, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.codes import blank, upc_key
from shelfwise.operators.graph import connected_components, star_edges
from shelfwise.plans.stores import LINK_PREFIX


ITEM = "struct(inv_pk, inv_cpk) AS item"


def _groups(components: DataFrame) -> DataFrame:
    return components.select(
        F.col("node.inv_pk").alias("inv_pk"),
        F.col("node.inv_cpk").alias("inv_cpk"),
        F.col("component.inv_pk").alias("group_pk"),
        F.col("component.inv_cpk").alias("group_cpk"),
        F.col("size").alias("group_size"),
    )


def linked_item_groups(inventory: DataFrame) -> DataFrame:
    """Connected groups of items linked by notes naming another item's scan code.

    All items that name or carry one code belong together as soon as some item
    names it and some item carries it, so each such code adds a star of edges
    rather than every pair of naming and carrying items.
    """
    naming = inventory.where(F.col("inv_memo").startswith(LINK_PREFIX)).select(
        F.expr(ITEM), F.expr(f"substring(inv_memo, {len(LINK_PREFIX) + 1})").alias("code")
    )
    carrying = inventory.where(F.col("inv_scancode") != "").select(F.expr(ITEM), F.col("inv_scancode").alias("code"))
    members = naming.join(carrying.select("code").distinct(), "code", "left_semi").unionByName(
        carrying.join(naming.select("code").distinct(), "code", "left_semi")
    )
    return _groups(connected_components(star_edges(members, "code", "item")))


def duplicate_item_groups(inventory: DataFrame) -> DataFrame:
    """Items that are probably one product: sharing a canonical UPC or a supplier's order code, transitively."""
    by_upc = inventory.select(F.expr(ITEM), F.concat(F.lit("upc:"), upc_key(blank("inv_scancode"))).alias("g")).where(
        F.col("g") != "upc:"
    )
    by_code = inventory.where(F.col("ven_companyname").isNotNull() & F.col("ord_supplierstocknumber").isNotNull()).select(
        F.expr(ITEM), F.to_json(F.array("ven_companyname", "ord_supplierstocknumber")).alias("g")
    )
    edges = star_edges(by_upc.unionByName(by_code), "g", "item")
    return _groups(connected_components(edges))
