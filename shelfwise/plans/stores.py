"""Store-level views of the catalog: offers, taxes, assortment, sales recency and prices.

Views over inventory rows work per item key or per (item key, store); views
over the item report read its store blocks.  Store blocks are turned into
rows with one ``explode`` (a narrow operation) rather than a union of scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import ALBERTA, REPORTED_STORES, Store, as_date
from shelfwise.functions.codes import blank
from shelfwise.functions.dates import cutoff_date, sale_date, zero_mover
from shelfwise.functions.money import margin
from shelfwise.operators.offers import ITEM_KEY, OFFER_NAMES, distinct_offers, offers_long, store_offer_blocks
from shelfwise.operators.taxes import store_tax_text
from shelfwise.plans.checks import trim_space
from shelfwise.plans.report import latest_per_scan_code

FAMILY_KEY = ["inv_fml_fk", "inv_fml_cfk"]


def item_keys(inventory: DataFrame) -> DataFrame:
    return inventory.select(*ITEM_KEY).distinct()


def store_offer_pivot(inventory: DataFrame, stores: Sequence[Store] = REPORTED_STORES) -> DataFrame:
    """One row per item key with every reported store's chosen offer and its number of distinct offers."""
    # All stores' offers are read, since an item that only other stores carry has a row too.
    blocks = distinct_offers(inventory).groupBy(*ITEM_KEY).agg(
        *[F.min(F.when(F.col("inv_sto_fk") == s.key, F.struct(*OFFER_NAMES))).alias(s.prefix) for s in stores],
        *[F.count(F.when(F.col("inv_sto_fk") == s.key, 1)).alias(f"offers_{s.prefix}") for s in stores],
    )
    cols = [*ITEM_KEY]
    for s in stores:
        cols += [F.col(f"{s.prefix}.{n}").alias(f"{s.prefix}_{n}") for n in OFFER_NAMES]
        cols.append(f"offers_{s.prefix}")
    return blocks.select(*cols)


def store_offers_long(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per (item key, store), every store, with the chosen offer and its margin."""
    prefixes = stores.select(F.col("sto_pk").alias("inv_sto_fk"), "sto_prefix")
    return offers_long(inventory).join(prefixes, "inv_sto_fk", "left").select(
        *ITEM_KEY, "inv_sto_fk", "sto_prefix", *OFFER_NAMES, "margin", "n_offers"
    )


def store_tax_status(inventory: DataFrame, tax_links: DataFrame, stores: Sequence[Store] = REPORTED_STORES) -> DataFrame:
    """Tax status text per reported store for every item key in the inventory ('' when none)."""
    taxes = store_tax_text(tax_links, stores)
    return item_keys(inventory).join(taxes, ITEM_KEY, "left").select(
        *ITEM_KEY, *[blank(f"{s.prefix}_tax").alias(f"{s.prefix}_tax") for s in stores]
    )


def zero_mover_ab_margins(inventory: DataFrame, as_of: dt.date | str | None = None, store: Store = ALBERTA) -> DataFrame:
    """Every scan code's last sale, zero-mover flag and one store's offer and margin."""
    winners = latest_per_scan_code(inventory).select("scan_code", *ITEM_KEY, "last_sold")
    offers = store_offer_blocks(inventory, [store])
    o = F.col(store.prefix)
    p = store.prefix
    return winners.join(offers, ITEM_KEY, "left").select(
        "scan_code",
        "last_sold",
        zero_mover("last_sold", cutoff_date(as_date(as_of))).alias("zero_mover"),
        o["cost"].alias(f"{p}_cost"),
        o["retail"].alias(f"{p}_retail"),
        margin(o["cost"], o["retail"]).alias(f"{p}_margin"),
    )


def zero_movers(report: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Report rows that have not sold in the year before ``as_of``."""
    return report.where(F.col("zero_mover") == "Yes").select(
        "scan_code", "upc", "name", "department", "sub_dept", "disco", "last_sold",
        F.datediff(F.lit(as_date(as_of)), F.col("last_sold")).alias("days_unsold"),
    )


def zero_movers_by_department(report: DataFrame) -> DataFrame:
    """Zero-mover share per department as the report shows it."""
    return report.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("zero_mover") == "Yes").alias("n_zero_movers"),
        F.count_if(F.col("last_sold").isNull()).alias("n_never_sold"),
        F.count_if(F.col("disco") == 1).alias("n_discontinued"),
    ).withColumn("zero_share", F.col("n_zero_movers") / F.col("n_items"))


def store_zero_movers(inventory: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """(Item, store) pairs not sold there in a year, and whether the item sells elsewhere."""
    cutoff = cutoff_date(as_date(as_of))
    per_store = inventory.groupBy(*ITEM_KEY, "inv_sto_fk").agg(F.max(sale_date("sil_lastsold")).alias("last_sold"))
    item = Window.partitionBy(*ITEM_KEY)
    # A row kept here has no sale after the cutoff, so any such sale of the
    # item happened in another store.
    elsewhere = F.max(F.when(F.col("last_sold") > cutoff, F.col("last_sold"))).over(item)
    return (
        per_store.withColumn("elsewhere_last_sold", elsewhere)
        .where(F.col("last_sold").isNull() | (F.col("last_sold") <= cutoff))
        .select(*ITEM_KEY, "inv_sto_fk", "last_sold", F.col("elsewhere_last_sold").isNotNull().alias("sold_elsewhere"), "elsewhere_last_sold")
    )


def store_rows(report: DataFrame, fields: Sequence[str], stores: Sequence[Store] = REPORTED_STORES) -> DataFrame:
    """One row per (report row, store) carrying that store's block fields."""
    blocks = F.array(
        *[F.struct(F.lit(s.prefix).alias("store"), *[F.col(f"{s.prefix}_{f}").alias(f) for f in fields]) for s in stores]
    )
    keep = [c for c in report.columns if not any(c.startswith(f"{s.prefix}_") for s in stores)]
    return report.select(*keep, F.explode(blocks).alias("_b")).select(*keep, "_b.*")


def margin_by_sub_dept(report: DataFrame) -> DataFrame:
    """Margin profile per reported store and sub-department."""
    rows = store_rows(report.select("sub_dept", *[f"{s.prefix}_margin" for s in REPORTED_STORES]), ["margin"])
    m = F.col("margin")
    return rows.groupBy("store", "sub_dept").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(m).alias("n_priced"),
        F.avg(m).alias("avg_margin"),
        F.min(m).alias("min_margin"),
        F.max(m).alias("max_margin"),
        F.count_if(m < 0).alias("n_negative"),
    )


def negative_margin_items(report: DataFrame) -> DataFrame:
    """Report items that sell below cost in a reported store."""
    fields = ["cost", "retail", "margin", "supplier"]
    base = report.select("scan_code", "upc", "name", "sub_dept", *[f"{s.prefix}_{f}" for s in REPORTED_STORES for f in fields])
    return store_rows(base, fields).where(F.col("margin") < 0).select(
        "scan_code", "store", "upc", "name", "sub_dept", "cost", "retail", "margin", "supplier"
    )


def retail_spread_across_stores(report: DataFrame, stores: Sequence[Store] = REPORTED_STORES) -> DataFrame:
    """Items whose shelf price differs between reported stores, with the cheapest store."""
    prices = F.filter(
        F.array(*[F.struct(F.col(f"{s.prefix}_retail").alias("retail"), F.lit(s.prefix).alias("store")) for s in stores]),
        lambda p: p["retail"].isNotNull(),
    )
    retails = F.transform(F.col("_p"), lambda p: p["retail"])
    low = F.array_min(retails)
    return (
        report.select("scan_code", "upc", prices.alias("_p"))
        .where(F.size(F.array_distinct(retails)) >= 2)
        .select(
            "scan_code",
            "upc",
            F.size("_p").alias("n_priced"),
            low.alias("min_retail"),
            F.array_max(retails).alias("max_retail"),
            (F.array_max(retails) - low).cast("decimal(19,4)").alias("spread"),
            F.filter(F.col("_p"), lambda p: p["retail"] == low)[0]["store"].alias("cheapest_store"),
        )
    )


def supplier_mismatch_across_stores(report: DataFrame, stores: Sequence[Store] = REPORTED_STORES) -> DataFrame:
    """Items bought from different suppliers in different reported stores (case and outer spaces ignored)."""
    compared = F.array_distinct(
        F.filter(F.array(*[F.lower(trim_space(F.col(f"{s.prefix}_supplier"))) for s in stores]), lambda x: x != "")
    )
    return (
        report.select("scan_code", *[f"{s.prefix}_supplier" for s in stores], F.size(compared).alias("n_suppliers"))
        .where(F.col("n_suppliers") >= 2)
    )


def assortment_gaps(inventory: DataFrame) -> DataFrame:
    """Items carried in some but not all of the three reported stores (the outlet never counts)."""
    sto = F.col("inv_sto_fk")
    flags = inventory.groupBy(*ITEM_KEY).agg(
        F.bool_or(sto == 12).alias("in_ab"),
        F.bool_or(sto == 9).alias("in_vic"),
        F.bool_or(sto == 6).alias("in_ptc"),
        F.bool_or(sto == 3).alias("in_outlet"),
    )
    n = sum(F.col(c).cast("int") for c in ("in_ab", "in_vic", "in_ptc"))
    return flags.withColumn("n_reported", n.cast("int")).where(F.col("n_reported").between(1, 2))


def tax_status_counts(report: DataFrame) -> DataFrame:
    """How many report items carry each tax status in each reported store."""
    rows = store_rows(report.select(*[f"{s.prefix}_tax" for s in REPORTED_STORES]), ["tax"])
    return rows.groupBy("store", "tax").agg(F.count(F.lit(1)).alias("n_items"))


def store_overlap_counts(inventory: DataFrame) -> DataFrame:
    """Items carried in common by every pair of stores, pairs without overlap included.

    Each item's store set is bounded by the number of stores, so pairs are
    generated per item from that small set and counted; the list of store
    pairs comes from the per-store counts (one row per store).
    """
    per_item = inventory.groupBy(*ITEM_KEY).agg(F.array_sort(F.collect_set("inv_sto_fk")).alias("s"))
    def pair_of(a: Column, b: Column) -> Column:
        return F.struct(a.alias("store_a"), b.alias("store_b"))

    pairs = per_item.select(
        F.explode(F.flatten(F.transform("s", lambda a: F.transform(F.filter("s", lambda b: b > a), lambda b: pair_of(a, b))))).alias("p")
    ).groupBy("p.store_a", "p.store_b").agg(F.count(F.lit(1)).alias("n_both"))
    per_store = per_item.select(F.explode("s").alias("sto")).groupBy("sto").agg(F.count(F.lit(1)).alias("n"))
    all_stores = per_store.agg(F.array_sort(F.collect_list(F.struct("sto", "n"))).alias("c"))
    all_pairs = all_stores.select(
        F.explode(
            F.flatten(
                F.transform(
                    "c",
                    lambda a: F.transform(
                        F.filter("c", lambda b: b["sto"] > a["sto"]),
                        lambda b: F.struct(a["sto"].alias("store_a"), b["sto"].alias("store_b"), a["n"].alias("n_a"), b["n"].alias("n_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    return all_pairs.join(pairs, ["store_a", "store_b"], "left").select(
        "store_a", "store_b", "n_a", "n_b", F.coalesce("n_both", F.lit(0)).alias("n_both")
    )


def discontinued_still_selling(inventory: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Items flagged discontinued that still sold in the year before ``as_of``."""
    day = as_date(as_of)
    d = sale_date("sil_lastsold")
    recent = (d > cutoff_date(day)) & (d < F.lit(day))
    flagged = F.coalesce(F.col("inv_discontinued") == 1, F.lit(False))
    per_store = inventory.groupBy(*ITEM_KEY, "inv_sto_fk").agg(
        F.max(F.when(recent, d)).alias("last_sold"),
        F.bool_or(flagged).alias("any_flag"),
        F.bool_and(flagged).alias("all_flag"),
    )
    return (
        per_store.groupBy(*ITEM_KEY)
        .agg(
            F.max("last_sold").alias("last_sold"),
            F.count("last_sold").alias("n_stores_selling"),
            F.bool_or("any_flag").alias("_any"),
            F.bool_and("all_flag").alias("all_flagged"),
        )
        .where(F.col("_any") & F.col("last_sold").isNotNull())
        .select(*ITEM_KEY, "last_sold", "n_stores_selling", "all_flagged")
    )


def supplier_summary(inventory: DataFrame) -> DataFrame:
    """Per store and supplier: items bought, priced, their mean margin and how many sell below cost."""
    offers = offers_long(inventory)
    m = F.col("margin")
    return offers.groupBy("inv_sto_fk", blank("supplier").alias("supplier")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(m).alias("n_priced"),
        F.avg(m).alias("avg_margin"),
        F.count_if(m < 0).alias("n_negative"),
    )


def family_line_summary(inventory: DataFrame, family_lines: DataFrame) -> DataFrame:
    """Per family line: items, rows and stores using it and its last sale; unused lines show zeros."""
    lines = family_lines.groupBy("fml_pk", "fml_cpk").agg(F.min("fml_name").alias("fml_name"))
    usage = inventory.where(F.col("inv_fml_fk").isNotNull() & F.col("inv_fml_cfk").isNotNull()).groupBy(
        F.col("inv_fml_fk").alias("fml_pk"), F.col("inv_fml_cfk").alias("fml_cpk")
    ).agg(
        F.count_distinct(*ITEM_KEY).alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("inv_sto_fk").alias("n_stores"),
        F.max(sale_date("sil_lastsold")).alias("last_sold"),
    )
    return lines.join(usage, ["fml_pk", "fml_cpk"], "left").select(
        "fml_pk",
        "fml_cpk",
        "fml_name",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_items", "n_rows", "n_stores")],
        "last_sold",
    )


def last_sale_month_counts(inventory: DataFrame) -> DataFrame:
    """Inventory rows and items per store by month of last sale (never sold is its own month, NULL)."""
    month = F.trunc(sale_date("sil_lastsold"), "month").alias("sale_month")
    per_item = inventory.groupBy("inv_sto_fk", month, *ITEM_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("inv_sto_fk", "sale_month").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_items"))


def department_store_counts(inventory: DataFrame) -> DataFrame:
    """Items per department and store, with discontinued and never-sold counts."""
    per_item = inventory.groupBy(blank("dpt_name").alias("department"), "inv_sto_fk", *ITEM_KEY).agg(
        F.bool_or(F.coalesce(F.col("inv_discontinued") == 1, F.lit(False))).alias("disc"),
        F.count("sil_lastsold").alias("sold"),
    )
    return per_item.groupBy("department", "inv_sto_fk").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if("disc").alias("n_discontinued"),
        F.count_if(F.col("sold") == 0).alias("n_never_sold"),
    )


def store_price_index(inventory: DataFrame) -> DataFrame:
    """Each store's retail relative to the item's mean retail across the stores that price it."""
    offers = offers_long(inventory).where(F.col("retail") > 0).select(*ITEM_KEY, "inv_sto_fk", F.col("retail").cast("double").alias("r"))
    item = Window.partitionBy(*ITEM_KEY)
    rel = offers.withColumn("_n", F.count(F.lit(1)).over(item)).withColumn("_mean", F.avg("r").over(item)).where("_n >= 2")
    return rel.groupBy("inv_sto_fk").agg(F.count(F.lit(1)).alias("n_items"), F.avg(F.col("r") / F.col("_mean")).alias("price_index"))


def extract_row_count(inventory: DataFrame, extract: DataFrame) -> DataFrame:
    """Inventory rows, extract rows and report rows (distinct scan codes, NULL as '')."""
    counts = (
        inventory.select(F.lit("inventory_rows").alias("k"), F.lit(1).alias("v"))
        .unionByName(extract.select(F.lit("extract_rows").alias("k"), F.lit(1).alias("v")))
        .unionByName(
            inventory.select(blank("inv_scancode").alias("c")).distinct().select(F.lit("report_rows").alias("k"), F.lit(1).alias("v"))
        )
    )
    return counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint").alias(k) for k in ("inventory_rows", "extract_rows", "report_rows")]
    )


LINK_PREFIX = "LINK "


def linked_item_targets(inventory: DataFrame) -> DataFrame:
    """Resolve 'LINK <scan code>' notes to the item keys carrying that scan code."""
    notes = inventory.where(F.col("inv_memo").startswith(LINK_PREFIX)).select(
        F.col("inv_pk").alias("src_inv_pk"),
        F.col("inv_cpk").alias("src_inv_cpk"),
        F.expr(f"substring(inv_memo, {len(LINK_PREFIX) + 1})").alias("link_code"),
    ).distinct()
    targets = inventory.where(F.col("inv_scancode") != "").select(
        F.col("inv_scancode").alias("link_code"), F.col("inv_pk").alias("tgt_inv_pk"), F.col("inv_cpk").alias("tgt_inv_cpk")
    ).distinct()
    return notes.join(targets, "link_code", "left").select("src_inv_pk", "src_inv_cpk", "link_code", "tgt_inv_pk", "tgt_inv_cpk")

