"""The multi-store extract and the monthly item report.

The item report keeps one row per scan code: the most recently sold
inventory row supplies the descriptive columns, and every reported store
contributes a block of cost, retail, margin, supplier, order code, case pack
and tax status for that row's item.

Plan: reduce first, then join.  Three aggregations (winner per scan code,
chosen offer per item and store, tax codes per item and store) and three
left joins replace the eight self-joins and the wide DISTINCT a row-at-a-time
build would need; adding a store adds aggregate columns, not joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import REPORTED_STORES, Store, as_date
from shelfwise.functions.codes import blank, format_upc, upc_key
from shelfwise.functions.dates import cutoff_date, sale_date, zero_mover
from shelfwise.functions.money import format_percent, margin
from shelfwise.operators.choose import first_per_key, latest_first
from shelfwise.operators.family import FAMILY_KEY, family_names, with_family
from shelfwise.operators.offers import ITEM_KEY, OFFER_FIELDS, store_offer_blocks
from shelfwise.operators.taxes import store_tax_text


# Descriptive report columns and their inventory sources, in report order.
DESCRIPTIVE: tuple[tuple[str, str], ...] = (
    ("brand", "brd_name"),
    ("name", "inv_name"),
    ("size", "inv_size"),
    ("department", "dpt_name"),
    ("sub_dept", "pi1_description"),
    ("sub_dept_name", "pi2_description"),
    ("linked_item", "inv_memo"),
    ("disco", "inv_discontinued"),
)
DESCRIPTIVE_NAMES = [n for n, _ in DESCRIPTIVE]
TEXT_DESCRIPTIVE = [n for n in DESCRIPTIVE_NAMES if n != "disco"]

# Per-store block of the report, in column order.
STORE_BLOCK = ("cost", "retail", "margin", "supplier", "order_code", "unit", "tax")

# Store-block display headers.
BLOCK_HEADERS = {
    "cost": "Cost",
    "retail": "Retail",
    "margin": "Margin",
    "supplier": "Supplier",
    "order_code": "Order Code",
    "unit": "Unit",
    "tax": "Tax",
}

# Shared-column display headers, in report order.
SHARED_HEADERS = {
    "upc": "UPC",
    "brand": "Brand",
    "name": "Name",
    "size": "Size",
    "department": "Department",
    "sub_dept": "Sub Dpt",
    "sub_dept_name": "Sub Dpt Name",
    "family_line": "Family Line",
    "linked_item": "Linked Item",
    "disco": "Disco",
    "last_sold": "Last Sold",
    "zero_mover": "Zero Mover",
}

# Extract tax slots per store: (column, codes the slot excludes).  Victoria
# splits its links into a GST slot (not PST) and a PST slot (not GST).
EXTRACT_TAX_SLOTS: Mapping[str, tuple[tuple[str, tuple[int, ...]], ...]] = {
    "ab": (("ab_tax", ()),),
    "vic": (("vic_gst", (7,)), ("vic_pst", (2,))),
    "ptc": (("ptc_tax", ()),),
}


def report_columns(stores: Sequence[Store] = REPORTED_STORES) -> list[str]:
    """Report column names in order: scan_code, 12 shared columns, one block per store."""
    cols = ["scan_code", *SHARED_HEADERS]
    for s in stores:
        cols += [f"{s.prefix}_{c}" for c in STORE_BLOCK]
    return cols


def latest_per_scan_code(inventory: DataFrame) -> DataFrame:
    """For every scan code (NULL as ''), the inventory row that sold most recently.

    Latest sale date first, never-sold rows last, the time of day ignored;
    ties go to the lowest (inv_pk, inv_cpk, inv_sto_fk), then the descriptive
    columns and family key, NULLs first.  ``n_rows`` counts the group's rows.
    """
    rows = inventory.select(
        blank("inv_scancode").alias("scan_code"),
        sale_date("sil_lastsold").alias("last_sold"),
        *ITEM_KEY,
        "inv_sto_fk",
        *[F.col(src).alias(name) for name, src in DESCRIPTIVE],
        *FAMILY_KEY,
    )
    order = [
        *latest_first("last_sold"),
        *ITEM_KEY,
        "inv_sto_fk",
        *DESCRIPTIVE_NAMES,
        *FAMILY_KEY,
    ]
    payload = [*ITEM_KEY, "inv_sto_fk", "last_sold", *DESCRIPTIVE_NAMES, *FAMILY_KEY]
    return first_per_key(rows, ["scan_code"], order, payload, count_as="n_rows")


def _store_block(s: Store) -> list[Column]:
    o = F.col(s.prefix)
    return [
        o["cost"].alias(f"{s.prefix}_cost"),
        o["retail"].alias(f"{s.prefix}_retail"),
        margin(o["cost"], o["retail"]).alias(f"{s.prefix}_margin"),
        blank(o["supplier"]).alias(f"{s.prefix}_supplier"),
        blank(o["order_code"]).alias(f"{s.prefix}_order_code"),
        o["unit"].alias(f"{s.prefix}_unit"),
        blank(F.col(f"{s.prefix}_tax")).alias(f"{s.prefix}_tax"),
    ]


def item_report(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    as_of: dt.date | str | None = None,
    stores: Sequence[Store] = REPORTED_STORES,
    with_item_key: bool = False,
) -> DataFrame:
    """The monthly item report: one row per scan code, one column block per store.

    ``as_of`` is the run date; an item is a zero mover unless it sold after
    the same day a year earlier.  Missing text shows as ''; numbers and dates
    stay NULL.  Rows are unordered; ``report_order`` sorts them for display.
    ``with_item_key`` adds the key of the item that each row shows.
    """
    cutoff = cutoff_date(as_date(as_of))
    winners = latest_per_scan_code(inventory).drop("n_rows")
    # Only the codes travel to the family lines and back, not the whole rows.
    families = winners.select("scan_code", *FAMILY_KEY).join(family_names(family_lines), FAMILY_KEY).select("scan_code", "family_line")
    named = winners.drop(*FAMILY_KEY).join(families, "scan_code", "left")
    joined = named.join(store_offer_blocks(inventory, stores), ITEM_KEY, "left").join(store_tax_text(tax_links, stores), ITEM_KEY, "left")
    shared = [
        F.col("scan_code"),
        upc_key("scan_code").alias("upc"),
        *[blank(n).alias(n) for n in ("brand", "name", "size", "department", "sub_dept", "sub_dept_name")],
        blank("family_line").alias("family_line"),
        blank("linked_item").alias("linked_item"),
        F.col("disco"),
        F.col("last_sold"),
        zero_mover("last_sold", cutoff).alias("zero_mover"),
    ]
    blocks = [c for s in stores for c in _store_block(s)]
    return joined.select(*shared, *blocks, *(ITEM_KEY if with_item_key else ()))


def report_order(report: DataFrame) -> DataFrame:
    """Sort the report by sub-department as text, ties by scan code."""
    return report.orderBy(F.col("sub_dept").asc_nulls_first(), F.col("scan_code").asc_nulls_first())


def present(report: DataFrame, stores: Sequence[Store] = REPORTED_STORES, extra: Sequence[str] = ()) -> DataFrame:
    """The report as people read it: display headers, store blocks prefixed by
    the store label ('Alberta Cost'), UPCs grouped 1-5-5-1 and margins as percentages.

    Apply after ``report_order``; the ordering column is dropped here.  Columns
    named in ``extra`` follow as they are.
    """
    cols = [format_upc("upc").alias(SHARED_HEADERS["upc"])]
    cols += [F.col(c).alias(h) for c, h in SHARED_HEADERS.items() if c != "upc"]
    for s in stores:
        for c in STORE_BLOCK:
            col = F.col(f"{s.prefix}_{c}")
            if c == "margin":
                col = format_percent(col)
            cols.append(col.alias(f"{s.label} {BLOCK_HEADERS[c]}"))
    return report.select(*cols, *extra)


def export_headers(stores: Sequence[Store] = REPORTED_STORES) -> list[str]:
    """Headers of the report file that stores open; only the first store's order codes are named in full."""
    short = BLOCK_HEADERS | {"order_code": "Code"}
    return [*SHARED_HEADERS.values(), *[f"{s.label} {(short if i else BLOCK_HEADERS)[c]}" for i, s in enumerate(stores) for c in STORE_BLOCK]]


def store_extract(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    stores: Sequence[Store] = REPORTED_STORES,
    tax_slots: Mapping[str, tuple[tuple[str, tuple[int, ...]], ...]] = EXTRACT_TAX_SLOTS,
) -> DataFrame:
    """The multi-store extract: every inventory row combined with every partner
    row (family line, each store's offers, each tax slot's links), raw values
    and NULLs kept, fully repeated rows removed.

    Partners are reduced to their distinct values per key before they are
    combined, which yields the same set of rows as joining every partner row
    and de-duplicating afterwards, without building the repeats first.
    """
    keys = [s.key for s in stores]
    driving = inventory.select(
        F.col("inv_scancode").alias("scan_code"),
        *[F.col(src).alias(name) for name, src in DESCRIPTIVE[:6]],
        F.col("inv_memo").alias("linked_item"),
        F.col("inv_discontinued").alias("disco"),
        F.col("sil_lastsold").alias("last_sold"),
        *ITEM_KEY,
        *FAMILY_KEY,
    )
    families = family_lines.groupBy(
        F.col("fml_pk").alias("inv_fml_fk"), F.col("fml_cpk").alias("inv_fml_cfk")
    ).agg(F.collect_set(F.struct(F.col("fml_name").alias("family_line"))).alias("_family"))

    offer = F.struct(*[F.col(src).alias(name) for name, src in OFFER_FIELDS])
    offers = (
        inventory.where(F.col("inv_sto_fk").isin(keys))
        .groupBy(*ITEM_KEY)
        .agg(*[F.collect_set(F.when(F.col("inv_sto_fk") == s.key, offer)).alias(f"_{s.prefix}") for s in stores])
    )

    code = F.col("ilt_tax_fk")
    slot_aggs = []
    slot_names = []
    for s in stores:
        for name, excluded in tax_slots.get(s.prefix, ((f"{s.prefix}_tax", ()),)):
            cond = F.col("ilt_sto_fk") == s.key
            for e in excluded:
                cond = cond & (code != e)
            slot_aggs.append(F.collect_set(F.when(cond, F.struct(code.alias("code")))).alias(f"_{name}"))
            slot_names.append(name)
    taxes = (
        tax_links.where(F.col("ilt_sto_fk").isin(keys))
        .groupBy(F.col("ilt_inv_fk").alias("inv_pk"), F.col("ilt_inv_cfk").alias("inv_cpk"))
        .agg(*slot_aggs)
    )

    combined = with_family(driving.distinct(), families).join(offers, ITEM_KEY, "left").join(taxes, ITEM_KEY, "left")
    for arr in ["_family", *[f"_{s.prefix}" for s in stores], *[f"_{n}" for n in slot_names]]:
        combined = combined.withColumn(arr, F.explode_outer(arr))

    cols = [
        "scan_code",
        *[n for n, _ in DESCRIPTIVE[:6]],
        F.col("_family.family_line").alias("family_line"),
        "linked_item",
        "disco",
        "last_sold",
    ]
    slots_by_store = {s.prefix: [n for n, _ in tax_slots.get(s.prefix, ((f"{s.prefix}_tax", ()),))] for s in stores}
    for s in stores:
        o = F.col(f"_{s.prefix}")
        cols += [
            o["cost"].alias(f"{s.prefix}_cost"),
            o["retail"].alias(f"{s.prefix}_retail"),
            o["supplier"].alias(f"{s.prefix}_supplier"),
            o["order_code"].alias(f"{s.prefix}_order_code"),
            o["unit"].alias(f"{s.prefix}_unit"),
        ]
        cols += [F.col(f"_{n}.code").alias(n) for n in slots_by_store[s.prefix]]
    return combined.select(*cols).distinct()
