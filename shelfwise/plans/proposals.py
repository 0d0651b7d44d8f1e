"""What to do about offers and taxes: cheaper offers, price changes that are due, tax set-ups that disagree."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import ALBERTA, PORT_CREDIT, VICTORIA, Store, as_date
from shelfwise.functions.codes import lookup_key
from shelfwise.functions.money import margin
from shelfwise.operators.choose import first_per_key
from shelfwise.operators.offers import ITEM_KEY, distinct_offers, offers_long
from shelfwise.plans.audit import current_lines
from shelfwise.plans.checks import trim_space
from shelfwise.plans.sheets import validation_reason

#: The tax code that holds the federal sales tax: GST, or HST where a store has that.
FEDERAL_CODES: Mapping[Store, int] = {ALBERTA: 2, VICTORIA: 2, PORT_CREDIT: 5}


def federal_tax_conflicts(inventory: DataFrame, tax_links: DataFrame, codes: Mapping[Store, int] = FEDERAL_CODES) -> DataFrame:
    """Items that are federally taxed in one store and not in another; NULL for stores that don't carry the item.

    Inventory rows and tax links are counted in one aggregation by item, so neither is joined to the other.
    """
    federal = F.lit(False)
    for store, code in codes.items():
        federal |= (F.col("ilt_sto_fk") == store.key) & (F.col("ilt_tax_fk") == code)
    carried = inventory.select(*ITEM_KEY, F.col("inv_sto_fk").alias("store"), F.lit(False).alias("taxed"))
    links = tax_links.where(federal).select(F.col("ilt_inv_fk").alias("inv_pk"), F.col("ilt_inv_cfk").alias("inv_cpk"), F.col("ilt_sto_fk").alias("store"), F.lit(True).alias("taxed"))
    seen = [F.bool_or(F.when(F.col("store") == s.key, F.col("taxed") == taxed)).alias(f"{s.prefix}_{taxed}") for s in codes for taxed in (False, True)]
    items = carried.where(F.col("store").isin([s.key for s in codes])).unionByName(links).groupBy(*ITEM_KEY).agg(*seen)
    taxed = items.select(*ITEM_KEY, *[F.when(F.col(f"{s.prefix}_False"), F.col(f"{s.prefix}_True")).alias(f"{s.prefix}_taxed") for s in codes])
    stores = F.array(*[f"{s.prefix}_taxed" for s in codes])
    return taxed.where(F.array_contains(stores, True) & F.array_contains(stores, False))


def cheaper_offers(inventory: DataFrame) -> DataFrame:
    """Items that a store could buy for less: the cheapest known offer for the same item and case pack, from any store or supplier.

    Offers without a supplier or a cost above 0 are no alternative.  Of equally cheap ones the
    first by supplier, order code and store is named, NULLs first.
    """
    known = distinct_offers(inventory).where(F.col("supplier").isNotNull() & (F.col("cost") > 0))
    best = known.groupBy(*ITEM_KEY, "unit").agg(F.min(F.struct("cost", "supplier", "order_code", "inv_sto_fk")).alias("best"))
    cost, lowest = F.col("cost"), F.col("best.cost")
    return offers_long(inventory).join(best, [*ITEM_KEY, "unit"]).where(lowest < cost).select(
        *ITEM_KEY,
        "inv_sto_fk",
        "supplier",
        "cost",
        "unit",
        lowest.alias("best_cost"),
        F.col("best.supplier").alias("best_supplier"),
        F.col("best.order_code").alias("best_order_code"),
        F.col("best.inv_sto_fk").alias("best_sto_fk"),
        ((cost - lowest).cast("double") / cost.cast("double")).alias("saving"),
    )


#: What a price change file sets, and the sheet column that proposes it.
PROPOSED = {
    "cost": "new_case_cost",
    "retail": "new_unit_retail",
    "unit": "new_case_pack",
    "supplier": "new_supplier",
    "order_code": "new_order_code",
    "tax": "new_tax",
    "sub_dept": "new_sub_dept",
    "sub_dept_name": "new_sub_dept_name",
}
PRICE_CHANGE_COLUMNS = ["scan_code", *ITEM_KEY, "cost", "retail", "margin", "unit", "supplier", "order_code", "sub_dept", "sub_dept_name", "tax", "n_lines"]


def _given(column: str, text: bool) -> Column:
    return trim_space(F.col(column)) != "" if text else F.col(column).isNotNull()


def price_change_file(report: DataFrame, sheet: DataFrame, as_of: dt.date | str | None = None, store: Store = ALBERTA) -> DataFrame:
    """One new record for every item whose current, valid sheet lines are due on ``as_of``.

    ``report`` carries its item keys.  Each record starts from the store's own figures; the due lines
    then apply in order of effective date, receipt and line number, and what a line leaves blank stays.  As the last
    proposal for a figure wins, each is an aggregate of its own, and lines are never put in order.
    """
    day = as_date(as_of)
    texts = {f.name for f in sheet.schema if f.dataType.simpleString() == "string"}
    due = current_lines(sheet).where(validation_reason().isNull() & (F.col("effective_date") <= F.lit(day))).withColumn("_key", lookup_key("upc"))
    in_order = ["effective_date", "received_at", "line_id"]
    last = [F.max(F.when(_given(new, new in texts), F.struct(*in_order, F.col(new).alias("value"))))["value"].alias(f"_{name}") for name, new in PROPOSED.items()]
    proposed = due.where(F.col("_key").isNotNull()).groupBy("_key").agg(*last, F.count(F.lit(1)).alias("n_lines"))

    own = {name: name if name.startswith("sub_dept") else f"{store.prefix}_{name}" for name in PROPOSED}
    rows = report.select(lookup_key("scan_code").alias("_key"), "scan_code", *ITEM_KEY, *[F.col(c).alias(name) for name, c in own.items()])
    items = first_per_key(rows.where(F.col("_key").isNotNull()), ["_key"], [F.col("sub_dept"), F.col("scan_code")], ["scan_code", *ITEM_KEY, *own])
    changed = items.join(proposed, "_key").withColumns({name: F.coalesce(f"_{name}", name) for name in PROPOSED})
    return changed.withColumn("margin", margin("cost", "retail")).select(*PRICE_CHANGE_COLUMNS)
