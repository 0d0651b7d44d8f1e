"""Catalog data-quality checks and clean-up lists.

Each check is an aggregation over the sources; none collects rows to the
driver.  Lists that appear in the output (codes, variants, item keys) are
bounded by what they describe, not by the table size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import as_date
from shelfwise.functions.codes import blank, is_numeric_code, scan_code_shape, upc_key
from shelfwise.operators.family import FAMILY_KEY, with_family
from shelfwise.operators.offers import ITEM_KEY, OFFER_NAMES, distinct_offers

# Earliest believable last sale of the store system.
DEFAULT_FLOOR = dt.date(2000, 1, 1)

# White space at either end, Unicode-aware.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Trim white space (not only blanks) from both ends."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def upc_keys(inventory: DataFrame) -> DataFrame:
    """Canonical UPC of every distinct scan code (NULL as '') and how many items carry it."""
    codes = inventory.select(blank("inv_scancode").alias("scan_code"), *ITEM_KEY)
    return codes.groupBy("scan_code").agg(F.count_distinct(*ITEM_KEY).alias("n_items")).select(
        "scan_code",
        upc_key("scan_code").alias("upc"),
        is_numeric_code("scan_code").alias("is_numeric"),
        "n_items",
    )


def upc_collisions(inventory: DataFrame) -> DataFrame:
    """UPCs reached by two or more raw scan codes once leading zeros are dropped."""
    rows = inventory.select(blank("inv_scancode").alias("scan_code"), *ITEM_KEY).withColumn("upc", upc_key("scan_code"))
    per_code = rows.groupBy("upc", "scan_code").agg(F.lit(1).alias("_one"))
    collided = per_code.groupBy("upc").agg(
        F.count(F.lit(1)).alias("n_codes"), F.array_sort(F.collect_list("scan_code")).alias("scan_codes")
    ).where(F.col("n_codes") >= 2)
    items = rows.join(collided.select("upc"), "upc", "left_semi").groupBy("upc").agg(
        F.count_distinct(*ITEM_KEY).alias("n_items")
    )
    return collided.join(items, "upc").select("upc", "n_codes", "scan_codes", "n_items")


def duplicate_scan_codes(inventory: DataFrame) -> DataFrame:
    """Non-empty raw scan codes held by two or more item keys."""
    return (
        inventory.where(F.col("inv_scancode") != "")
        .groupBy(F.col("inv_scancode").alias("scan_code"))
        .agg(
            F.count_distinct(*ITEM_KEY).alias("n_items"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("inv_sto_fk").alias("n_stores"),
            F.array_sort(F.collect_set(F.struct(*ITEM_KEY))).alias("items"),
        )
        .where(F.col("n_items") >= 2)
    )


def dangling_family_keys(inventory: DataFrame, family_lines: DataFrame) -> DataFrame:
    """Complete family keys in the inventory that no family_lines row has."""
    keys = family_lines.select(F.col("fml_pk").alias("inv_fml_fk"), F.col("fml_cpk").alias("inv_fml_cfk"))
    used = inventory.where(F.col("inv_fml_fk").isNotNull() & F.col("inv_fml_cfk").isNotNull())
    return (
        used.join(keys, FAMILY_KEY, "left_anti")
        .groupBy(*FAMILY_KEY)
        .agg(F.count_distinct(*ITEM_KEY).alias("n_items"), F.count(F.lit(1)).alias("n_rows"))
    )


def orphan_tax_links(inventory: DataFrame, tax_links: DataFrame) -> DataFrame:
    """Tax links whose item has no inventory row in the link's store.

    One join against the item's set of stores (bounded by the store count)
    answers both "carried in this store" and "known anywhere".
    """
    stores = inventory.groupBy(F.col("inv_pk").alias("ilt_inv_fk"), F.col("inv_cpk").alias("ilt_inv_cfk")).agg(
        F.collect_set("inv_sto_fk").alias("_stores")
    )
    return (
        tax_links.join(stores, ["ilt_inv_fk", "ilt_inv_cfk"], "left")
        .where(F.col("_stores").isNull() | ~F.array_contains("_stores", F.col("ilt_sto_fk")))
        .select("ilt_pk", "ilt_inv_fk", "ilt_inv_cfk", "ilt_sto_fk", "ilt_tax_fk", F.col("_stores").isNotNull().alias("item_known"))
    )


def suspect_sale_dates(inventory: DataFrame, as_of: dt.date | str | None = None, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Last sales on or after the report date ('future') or before the system's floor ('too_old')."""
    start = F.lit(as_date(as_of)).cast("timestamp_ntz")
    low = F.lit(floor).cast("timestamp_ntz")
    ts = F.col("sil_lastsold")
    return (
        inventory.where(ts.isNotNull() & ((ts >= start) | (ts < low)))
        .select(*ITEM_KEY, "inv_sto_fk", "inv_scancode", "sil_lastsold", F.when(ts >= start, "future").otherwise("too_old").alias("kind"))
    )


def second_offers(inventory: DataFrame) -> DataFrame:
    """Every distinct offer of (item, store) pairs with two or more; ``chosen`` marks the report's pick."""
    offers = distinct_offers(inventory)
    pairs = (
        offers.groupBy(*ITEM_KEY, "inv_sto_fk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*OFFER_NAMES)).alias("_chosen"))
        .where(F.col("_n") >= 2)
    )
    return offers.join(pairs, [*ITEM_KEY, "inv_sto_fk"]).select(
        *ITEM_KEY, "inv_sto_fk", *OFFER_NAMES, F.struct(*OFFER_NAMES).eqNullSafe(F.col("_chosen")).alias("chosen")
    )


def normalize_name(c: Column) -> Column:
    """Supplier name as compared: trimmed, inner white space collapsed, a trailing '.' dropped, lower case."""
    squeezed = F.regexp_replace(trim_space(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"\.$", ""))


def supplier_name_variants(inventory: DataFrame, price_sheet: DataFrame) -> DataFrame:
    """Normalised supplier names written two or more ways across the catalog and the sheets."""
    inv = inventory.where(F.col("ven_companyname").isNotNull()).groupBy(F.col("ven_companyname").alias("raw")).agg(
        F.count(F.lit(1)).alias("n_inventory_rows"), F.lit(0).cast("bigint").alias("n_sheet_lines")
    )
    sheet = price_sheet.where(F.col("vendor").isNotNull()).groupBy(F.col("vendor").alias("raw")).agg(
        F.lit(0).cast("bigint").alias("n_inventory_rows"), F.count(F.lit(1)).alias("n_sheet_lines")
    )
    names = inv.unionByName(sheet).groupBy("raw").agg(
        F.sum("n_inventory_rows").alias("n_inventory_rows"), F.sum("n_sheet_lines").alias("n_sheet_lines")
    )
    return (
        names.withColumn("norm_name", normalize_name(F.col("raw")))
        .where(F.col("norm_name") != "")
        .groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("raw")).alias("variants"),
            F.sum("n_inventory_rows").alias("n_inventory_rows"),
            F.sum("n_sheet_lines").alias("n_sheet_lines"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def sub_dept_name_conflicts(inventory: DataFrame) -> DataFrame:
    """Sub-department numbers that carry two or more names (NULL counting as a name)."""
    pairs = inventory.where(F.col("pi1_description").isNotNull()).groupBy(
        F.col("pi1_description").alias("sub_dept"), F.col("pi2_description").alias("name")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        pairs.groupBy("sub_dept")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("name")).alias("names"),
            F.bool_or(F.col("name").isNull()).alias("has_null"),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def scan_code_shapes(inventory: DataFrame) -> DataFrame:
    """Scan-code shapes per store: rows and distinct raw codes (blank counts as one code)."""
    per_code = inventory.groupBy("inv_sto_fk", blank("inv_scancode").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return per_code.groupBy("inv_sto_fk", scan_code_shape("code").alias("shape")).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_codes")
    )


def family_line_names(inventory: DataFrame, family_lines: DataFrame) -> DataFrame:
    """Family-line name for every distinct (item key, family key) in the inventory."""
    names = family_lines.groupBy(F.col("fml_pk").alias("inv_fml_fk"), F.col("fml_cpk").alias("inv_fml_cfk")).agg(
        F.min("fml_name").alias("family_line"), F.lit(True).alias("has_family_line")
    )
    combos = inventory.select(*ITEM_KEY, *FAMILY_KEY).distinct()
    return with_family(combos, names).select(
        *ITEM_KEY, *FAMILY_KEY, "family_line", F.coalesce("has_family_line", F.lit(False)).alias("has_family_line")
    )


def _count(table: str, check: str, df: DataFrame, n: Column | None = None) -> DataFrame:
    agg = n if n is not None else F.count(F.lit(1))
    return df.agg(agg.cast("bigint").alias("n")).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "n")


def source_quality_counts(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    price_sheet: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One count per known defect of the sources; all ten checks are always present."""
    start = F.lit(as_date(as_of)).cast("timestamp_ntz")
    inv_rows = inventory.agg(
        F.count_if(F.coalesce(F.col("inv_scancode"), F.lit("")) == "").alias("blank"),
        F.count_if(F.col("sil_lastsold") >= start).alias("after"),
        F.count_if(F.col("sil_lastsold").isNull()).alias("never"),
    )
    simple = inv_rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("blank_scan_code").alias("check_name"), F.col("blank").alias("n")),
                F.struct(F.lit("sale_after_as_of").alias("check_name"), F.col("after").alias("n")),
                F.struct(F.lit("never_sold").alias("check_name"), F.col("never").alias("n")),
            )
        ).alias("c")
    ).select(F.lit("inventory_master").alias("table_name"), "c.check_name", F.col("c.n").cast("bigint").alias("n"))
    # Rows minus distinct rows: every group of equal rows contributes its size minus one.
    repeats = inventory.groupBy(*inventory.columns).agg(F.count(F.lit(1)).alias("k"))
    second = distinct_offers(inventory).groupBy(*ITEM_KEY, "inv_sto_fk").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    fam_keys = family_lines.select(F.col("fml_pk").alias("inv_fml_fk"), F.col("fml_cpk").alias("inv_fml_cfk"))
    dangling = inventory.where(F.col("inv_fml_fk").isNotNull() & F.col("inv_fml_cfk").isNotNull()).join(
        fam_keys, FAMILY_KEY, "left_anti"
    )
    item_stores = inventory.select(
        F.col("inv_pk").alias("ilt_inv_fk"), F.col("inv_cpk").alias("ilt_inv_cfk"), F.col("inv_sto_fk").alias("ilt_sto_fk")
    ).distinct()
    orphans = tax_links.join(item_stores, ["ilt_inv_fk", "ilt_inv_cfk", "ilt_sto_fk"], "left_anti")
    family_rows = family_lines.agg(
        (F.count(F.lit(1)) - F.count_distinct("fml_pk", "fml_cpk")).alias("n")
    ).select(F.lit("family_lines").alias("table_name"), F.lit("repeated_key").alias("check_name"), F.col("n").cast("bigint"))
    resent = (
        price_sheet.groupBy("sheet_id", "line_no").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    )
    return (
        _count("inventory_master", "repeated_row", repeats, F.coalesce(F.sum(F.col("k") - 1), F.lit(0)))
        .unionByName(simple)
        .unionByName(_count("inventory_master", "second_offer", second))
        .unionByName(_count("inventory_master", "dangling_family", dangling))
        .unionByName(_count("item_tax_links", "orphan_link", orphans))
        .unionByName(_count("item_tax_links", "null_code", tax_links, F.count_if(F.col("ilt_tax_fk").isNull())))
        .unionByName(family_rows)
        .unionByName(_count("price_sheet_lines", "resent_line", resent, F.coalesce(F.sum("k"), F.lit(0))))
    )

