"""Declared schemas of the catalog sources.

Sources are always read with these types, never inferred.  Non-nullable
fields are the keys a row cannot exist without.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


INVENTORY_MASTER = T.StructType([
    _f("inv_pk", T.LongType(), False),
    _f("inv_cpk", T.IntegerType(), False),
    _f("inv_sto_fk", T.IntegerType(), False),
    _f("inv_scancode", T.StringType()),
    _f("brd_name", T.StringType()),
    _f("inv_name", T.StringType()),
    _f("inv_size", T.StringType()),
    _f("dpt_name", T.StringType()),
    _f("pi1_description", T.StringType()),
    _f("pi2_description", T.StringType()),
    _f("inv_fml_fk", T.LongType()),
    _f("inv_fml_cfk", T.IntegerType()),
    _f("inv_memo", T.StringType()),
    _f("inv_discontinued", T.IntegerType()),
    _f("sil_lastsold", T.TimestampNTZType()),
    _f("inv_lastcost", MONEY),
    _f("sib_baseprice", MONEY),
    _f("ven_companyname", T.StringType()),
    _f("ord_supplierstocknumber", T.StringType()),
    _f("ord_quantityinorderunit", MONEY),
])

# A change to an item in a store: when, what ('D' removes it), and the item's new row.
INVENTORY_CHANGES = T.StructType([
    _f("chg_pk", T.LongType(), False),
    _f("chg_at", T.TimestampNTZType(), False),
    _f("chg_op", T.StringType()),
    *INVENTORY_MASTER.fields,
])

# Sub-departments that buyers chose for earlier vendor lines.
SUB_DEPT_DECISIONS = T.StructType([
    _f("dec_pk", T.LongType(), False),
    _f("decided_on", T.DateType()),
    _f("vendor", T.StringType()),
    _f("description", T.StringType()),
    _f("size_uom", T.StringType()),
    _f("sub_dept", T.StringType()),
    _f("sub_dept_name", T.StringType()),
])

ITEM_TAX_LINKS = T.StructType([
    _f("ilt_pk", T.LongType(), False),
    _f("ilt_inv_fk", T.LongType(), False),
    _f("ilt_inv_cfk", T.IntegerType(), False),
    _f("ilt_sto_fk", T.IntegerType(), False),
    _f("ilt_tax_fk", T.IntegerType()),
])

FAMILY_LINES = T.StructType([
    _f("fml_pk", T.LongType(), False),
    _f("fml_cpk", T.IntegerType(), False),
    _f("fml_name", T.StringType()),
])

PRICE_SHEET_LINES = T.StructType([
    _f("line_id", T.LongType(), False),
    _f("sheet_id", T.LongType(), False),
    _f("vendor", T.StringType()),
    _f("received_at", T.TimestampNTZType(), False),
    _f("effective_date", T.DateType()),
    _f("line_no", T.IntegerType(), False),
    _f("upc", T.StringType()),
    _f("description", T.StringType()),
    _f("size_uom", T.StringType()),
    _f("new_case_pack", MONEY),
    _f("new_case_cost", MONEY),
    _f("new_unit_retail", MONEY),
    _f("srp", MONEY),
    _f("new_supplier", T.StringType()),
    _f("new_order_code", T.StringType()),
    _f("new_sub_dept", T.StringType()),
    _f("new_sub_dept_name", T.StringType()),
    _f("new_tax", T.StringType()),
])

STORES = T.StructType([
    _f("sto_pk", T.IntegerType(), False),
    _f("sto_prefix", T.StringType(), False),
    _f("sto_name", T.StringType(), False),
    _f("sto_region", T.StringType(), False),
])

SOURCES: dict[str, T.StructType] = {
    "inventory_master": INVENTORY_MASTER,
    "item_tax_links": ITEM_TAX_LINKS,
    "family_lines": FAMILY_LINES,
    "price_sheet_lines": PRICE_SHEET_LINES,
    "stores": STORES,
}
