"""The vendor price audit.

Every received price-sheet line is looked up in the item report by its code
and shown beside the chosen store's current figures, with current and
proposed gross margins.  The lookup is one left join against the report cut
to one row per lookup key, not a search per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.codes import lookup_key
from shelfwise.functions.money import format_percent, margin, proposed_retail
from shelfwise.operators.choose import first_per_key, last_per_key

# Audit columns copied from the report's shared columns.
FROM_REPORT = (
    ("brand", "brand"),
    ("system_size", "size"),
    ("name", "name"),
    ("curr_sub_dept", "sub_dept"),
    ("curr_sub_dept_name", "sub_dept_name"),
)

# Audit columns copied from the chosen store's block.
FROM_STORE = (
    ("curr_case_pack", "unit"),
    ("curr_case_cost", "cost"),
    ("curr_unit_retail", "retail"),
    ("curr_supplier", "supplier"),
    ("curr_order_code", "order_code"),
    ("curr_tax", "tax"),
)

AUDIT_COLUMNS = [
    "line_id", "sheet_id", "line_no", "vendor", "upc", "matched", "brand", "description", "size_uom",
    "system_size", "name", "curr_case_pack", "new_case_pack", "curr_case_cost", "new_case_cost",
    "curr_unit_retail", "new_unit_retail", "srp", "curr_gm", "new_gm", "curr_supplier", "new_supplier",
    "curr_order_code", "new_order_code", "curr_sub_dept", "new_sub_dept", "curr_sub_dept_name",
    "new_sub_dept_name", "curr_tax", "new_tax",
]

# Headers of the audit file that buyers open, in file order.
AUDIT_HEADERS = {
    "vendor": "Vendor",
    "upc": "UPC/PLU#",
    "brand": "Brand",
    "description": "Description",
    "size_uom": "Size/ UOM",
    "system_size": "System Size",
    "name": "Name",
    "curr_case_pack": "Curr. Case Pack",
    "new_case_pack": "New Case Pack",
    "curr_case_cost": "Curr Case Cost",
    "new_case_cost": "New Case Cost",
    "curr_unit_retail": "Curr. Unit Retail",
    "new_unit_retail": "New Unit Retail",
    "srp": "SRP",
    "curr_gm": "Curr. GM%",
    "new_gm": "New GM%",
    "curr_supplier": "Curr. Supplier",
    "new_supplier": "New Supplier",
    "curr_order_code": "Curr. Item/Order Code #",
    "new_order_code": "New Item/Order Code #",
    "curr_sub_dept": "Curr Subdept #",
    "new_sub_dept": "New Subdept #",
    "curr_sub_dept_name": "Curr Subdept Name",
    "new_sub_dept_name": "New Subdept Name",
    "curr_tax": "Curr Tax Status",
    "new_tax": "New Tax Status",
}

CURRENT_AUDIT_COLUMNS = [
    "line_id", "sheet_id", "line_no", "vendor", "upc", "matched", "curr_case_cost", "new_case_cost",
    "curr_unit_retail", "new_unit_retail", "curr_gm", "new_gm",
]

SHEET_LINE_KEY = ["sheet_id", "line_no"]


def current_lines(sheet: DataFrame) -> DataFrame:
    """One current version per (sheet_id, line_no): latest received_at, ties to the larger line_id.

    The choice depends only on the rows, never on their arrival order or
    batching, so re-applying rows changes nothing.
    """
    return last_per_key(sheet, SHEET_LINE_KEY, [F.col("received_at"), F.col("line_id")])


def report_lookup(report: DataFrame, store: str = "ab") -> DataFrame:
    """The report cut to one row per lookup key: the first by (sub_dept, scan_code).

    Accepts a freshly built report or a published month (extra columns are
    ignored).  Rows whose key is blank never take part.
    """
    fields = [*FROM_REPORT, *[(a, f"{store}_{c}") for a, c in FROM_STORE]]
    rows = report.select(
        lookup_key("scan_code").alias("_key"),
        "sub_dept",
        "scan_code",
        *[F.col(src).alias(name) for name, src in fields],
    ).where(F.col("_key").isNotNull())
    return first_per_key(
        rows,
        ["_key"],
        [F.col("sub_dept"), F.col("scan_code")],
        [name for name, _ in fields],
    )


def price_audit(report: DataFrame, sheet: DataFrame, store: str = "ab", blank_cost: str = "null") -> DataFrame:
    """Audit sheet lines against the report's ``store`` block, one row per line.

    Keys on both sides are canonical UPCs in upper case; blank keys never
    match.  ``new_unit_retail`` defaults to the current retail.  A blank new
    case cost gives a NULL proposed margin, or counts as 0 with
    ``blank_cost="zero"``.
    """
    return audit_with_lookup(report_lookup(report, store), sheet, blank_cost)


def audit_with_lookup(lookup: DataFrame, sheet: DataFrame, blank_cost: str = "null") -> DataFrame:
    """Audit sheet lines against a report already cut to one row per lookup key (``report_lookup``)."""
    if blank_cost not in ("null", "zero"):
        raise ValueError("blank_cost must be 'null' or 'zero'")
    lookup = lookup.withColumn("_hit", F.lit(True))
    keyed = sheet.withColumn("_key", lookup_key("upc"))
    # Lines with a blank key cannot match; keeping them out of the join keeps
    # them from piling onto the single reducer of the NULL key.
    matched = keyed.where(F.col("_key").isNotNull()).join(lookup, "_key", "left")
    unmatched = keyed.where(F.col("_key").isNull())
    lines = matched.unionByName(unmatched, allowMissingColumns=True)

    new_retail = proposed_retail("new_unit_retail", "curr_unit_retail")
    new_cost = F.col("new_case_cost")
    if blank_cost == "zero":
        new_cost = F.coalesce(new_cost, F.lit(0).cast("decimal(19,4)"))
    out = lines.select(
        *[c for c in sheet.columns],
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
        *[F.col(name) for name, _ in FROM_REPORT],
        *[F.col(name) for name, _ in FROM_STORE],
    ).withColumns(
        {
            "new_unit_retail": new_retail,
            "curr_gm": margin("curr_case_cost", "curr_unit_retail"),
            "new_gm": margin(new_cost, new_retail),
        }
    )
    return out.select(*AUDIT_COLUMNS)


def present_audit(audit: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The audit as buyers read it: display headers, margins as percentages, then the columns named in ``extra``."""
    shown = {"curr_gm": format_percent("curr_gm"), "new_gm": format_percent("new_gm")}
    return audit.select(*[shown.get(c, F.col(c)).alias(header) for c, header in AUDIT_HEADERS.items()], *extra)


def current_price_audit(report: DataFrame, sheet: DataFrame, store: str = "ab") -> DataFrame:
    """The audit of the current version of every sheet line."""
    return price_audit(report, current_lines(sheet), store)


def audit_vendor_summary(audit: DataFrame) -> DataFrame:
    """Per vendor as written: sheets, lines, matches, mean margins and lines whose margin falls."""
    cg, ng = F.col("curr_gm"), F.col("new_gm")
    return audit.groupBy("vendor").agg(
        F.count_distinct("sheet_id").alias("n_sheets"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("matched").alias("n_matched"),
        F.avg(cg).alias("avg_curr_gm"),
        F.avg(ng).alias("avg_new_gm"),
        F.count_if(ng < cg).alias("n_margin_down"),
    )


def audit_margin_drops(audit: DataFrame, drop: float = 0.05) -> DataFrame:
    """Lines whose proposed margin is more than ``drop`` below the current one."""
    return audit.where(
        F.col("curr_gm").isNotNull() & F.col("new_gm").isNotNull() & ((F.col("curr_gm") - F.col("new_gm")) > F.lit(drop))
    ).select("line_id", "sheet_id", "line_no", "vendor", "upc", "curr_gm", "new_gm", (F.col("new_gm") - F.col("curr_gm")).alias("gm_change"))


def _outer_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def audit_unmatched_lines(audit: DataFrame, report: DataFrame) -> DataFrame:
    """Unmatched lines with a code, flagged when trimming white space would have matched them."""
    def trimmed_key(c: str) -> Column:
        return lookup_key(_outer_trim(F.col(c)))

    report_keys = report.select(trimmed_key("scan_code").alias("_tkey")).where(F.col("_tkey").isNotNull()).distinct()
    lines = audit.where(~F.col("matched") & F.col("upc").isNotNull() & (_outer_trim(F.col("upc")) != "")).withColumn(
        "_tkey", trimmed_key("upc")
    )
    hits = report_keys.withColumn("near_match", F.lit(True))
    return lines.join(hits, "_tkey", "left").select(
        "line_id", "sheet_id", "line_no", "vendor", "upc", "description", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def case_pack_changes(audit: DataFrame) -> DataFrame:
    """Matched lines proposing another case pack than the store orders in."""
    cur, new = F.col("curr_case_pack"), F.col("new_case_pack")
    return audit.where(F.col("matched") & cur.isNotNull() & new.isNotNull() & (cur != new)).select(
        "line_id", "vendor", "upc", "curr_case_pack", "new_case_pack", F.try_divide(new.cast("double"), F.when(cur != 0, cur.cast("double"))).alias("pack_ratio")
    )


# Attributes a sheet line can propose, as (name, current column, proposed column).
PROPOSED_ATTRIBUTES = (
    ("supplier", "curr_supplier", "new_supplier"),
    ("order_code", "curr_order_code", "new_order_code"),
    ("sub_dept", "curr_sub_dept", "new_sub_dept"),
    ("sub_dept_name", "curr_sub_dept_name", "new_sub_dept_name"),
    ("tax", "curr_tax", "new_tax"),
)


def proposed_attribute_changes(audit: DataFrame) -> DataFrame:
    """One row per matched line and attribute whose proposed value differs (case and outer spaces ignored)."""
    changes = F.array(
        *[
            F.struct(F.lit(name).alias("attribute"), F.col(cur).alias("curr_value"), F.col(new).alias("new_value"))
            for name, cur, new in PROPOSED_ATTRIBUTES
        ]
    )
    def norm(c: Column) -> Column:
        return F.lower(_outer_trim(c))

    rows = audit.where("matched").select("line_id", "vendor", "upc", F.explode(changes).alias("c")).select(
        "line_id", "c.attribute", "vendor", "upc", "c.curr_value", "c.new_value"
    )
    new = F.col("new_value")
    return rows.where(new.isNotNull() & (_outer_trim(new) != "") & ~norm(F.col("curr_value")).eqNullSafe(norm(new)))


def cost_change_by_vendor(audit: DataFrame) -> DataFrame:
    """Per vendor, the ratio of proposed to current case cost over matched lines with a positive current cost."""
    ratio = (F.col("new_case_cost").cast("double") / F.col("curr_case_cost").cast("double")).alias("ratio")
    lines = audit.where(F.col("matched") & (F.col("curr_case_cost") > 0) & F.col("new_case_cost").isNotNull()).select("vendor", ratio)
    return lines.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("ratio").alias("avg_ratio"),
        F.max("ratio").alias("max_ratio"),
        F.count_if(F.col("ratio") > 1).alias("n_increase"),
        F.count_if(F.col("ratio") < 1).alias("n_decrease"),
    )
