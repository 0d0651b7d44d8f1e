"""Runnable jobs: each reads the catalog sources under ``source_dir`` and returns its result.

Every job takes ``(spark, source_dir)`` plus keyword parameters with
defaults, reads the sources with their declared types and returns a
DataFrame.  Jobs whose output is a table (the report, the extract, the
audit, snapshots, quarantines, streaming state) write it under the session's
shared folder (see ``shelfwise.session``) and return the table as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import as_date
from shelfwise.plans import audit as audit_plans
from shelfwise.plans import changes, checks, proposals
from shelfwise.plans import report as report_plans
from shelfwise.plans import sheets
from shelfwise.plans import stores as store_plans
from shelfwise.schemas import INVENTORY_CHANGES, SUB_DEPT_DECISIONS
from shelfwise.session import job_location
from shelfwise.sources.catalog import load_catalog, read_source, source_path, stream_path
from shelfwise.sources.tables import latest_table, publish_version, replace_table, stage

Day = dt.date | str | None


def _inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "inventory_master")


def _sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "price_sheet_lines")


def _report(spark: SparkSession, source_dir: str, as_of: Day) -> DataFrame:
    cat = load_catalog(spark, source_dir)
    return report_plans.item_report(cat.inventory, cat.tax_links, cat.family_lines, as_date(as_of))


def _current_audit(spark: SparkSession, source_dir: str, as_of: Day) -> DataFrame:
    return audit_plans.current_price_audit(_report(spark, source_dir, as_of), _sheet(spark, source_dir))


def _keep(spark: SparkSession, df: DataFrame, job: str, source_dir: str, **params: object) -> DataFrame:
    """Replace the job's own table with ``df`` and return it as written."""
    return replace_table(spark, df, job_location(spark, job, source=source_dir, **params))


# --- the core outputs: extract, report, audit --------------------------------

def store_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-store extract, written as a table."""
    cat = load_catalog(spark, source_dir)
    df = report_plans.store_extract(cat.inventory, cat.tax_links, cat.family_lines)
    return _keep(spark, df, "store_extract", source_dir)


def item_report(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The monthly item report for ``as_of``, written as a table."""
    as_of = as_date(as_of)
    return _keep(spark, _report(spark, source_dir, as_of), "item_report", source_dir, as_of=as_of)


def item_report_all_stores(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The item report with one block per row of the stores table."""
    from shelfwise.config import stores_from_table

    cat = load_catalog(spark, source_dir)
    stores = stores_from_table(cat.stores)
    return report_plans.item_report(cat.inventory, cat.tax_links, cat.family_lines, as_date(as_of), stores)


def price_audit(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Every received sheet line audited against the item report, written as a table."""
    as_of = as_date(as_of)
    df = audit_plans.price_audit(_report(spark, source_dir, as_of), _sheet(spark, source_dir))
    return _keep(spark, df, "price_audit", source_dir, as_of=as_of)


def price_audit_blank_cost_zero(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The price audit with a blank proposed case cost counted as 0, as the audit spreadsheet does."""
    as_of = as_date(as_of)
    df = audit_plans.price_audit(_report(spark, source_dir, as_of), _sheet(spark, source_dir), blank_cost="zero")
    return _keep(spark, df, "price_audit_blank_cost_zero", source_dir, as_of=as_of)


def current_price_audit(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The audit of the current version of every sheet line."""
    return _current_audit(spark, source_dir, as_of).select(*audit_plans.CURRENT_AUDIT_COLUMNS)


# --- report building blocks --------------------------------------------------

def latest_per_scan_code(spark: SparkSession, source_dir: str) -> DataFrame:
    df = report_plans.latest_per_scan_code(_inventory(spark, source_dir))
    return df.select("scan_code", "inv_pk", "inv_cpk", "inv_sto_fk", "last_sold", "n_rows")


def store_offer_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.store_offer_pivot(_inventory(spark, source_dir))


def store_offers_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.store_offers_long(_inventory(spark, source_dir), read_source(spark, source_dir, "stores"))


def store_tax_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.store_tax_status(_inventory(spark, source_dir), read_source(spark, source_dir, "item_tax_links"))


def family_line_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_line_names(_inventory(spark, source_dir), read_source(spark, source_dir, "family_lines"))


def upc_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.upc_keys(_inventory(spark, source_dir))


def extract_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = load_catalog(spark, source_dir)
    extract = report_plans.store_extract(cat.inventory, cat.tax_links, cat.family_lines)
    return store_plans.extract_row_count(cat.inventory, extract)


def report_lookup(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The report cut to one row per lookup key, the first by (sub_dept, scan_code): what sheet lines match."""
    return audit_plans.report_lookup(_report(spark, source_dir, as_of)).withColumnRenamed("_key", "lookup_key")


def report_csv_export(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Export the display report of ``as_of`` as CSV with headers and return the files as read back."""
    from shelfwise.plans.publish import CSV_OPTIONS, export_csv

    day = as_date(as_of)
    path = job_location(spark, "report_csv_export", source=source_dir, as_of=day)
    export_csv(report_plans.present(report_plans.report_order(_report(spark, source_dir, day))), path, mode="overwrite")
    return spark.read.options(**CSV_OPTIONS).csv(path)


def store_report_csv_export(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Export the month's report and the audit of its valid vendor lines as CSV files, and return their records as read back."""
    from pyspark.sql import functions as F

    from shelfwise.plans.publish import export_file, read_records

    day = as_date(as_of)
    root = job_location(spark, "store_report_csv_export", source=source_dir, as_of=day)
    report = stage(_report(spark, source_dir, day), "report")
    lines = audit_plans.current_lines(_sheet(spark, source_dir)).where(sheets.validation_reason().isNull())
    shown = report_plans.present(report, extra=("sub_dept", "scan_code"))
    audit = audit_plans.present_audit(audit_plans.price_audit(report, lines), extra=("sheet_id", "line_no"))
    files = {
        "report": (shown, report_plans.export_headers(), ["sub_dept", "scan_code"]),
        "audit": (audit, audit.columns[:-2], ["sheet_id", "line_no"]),
    }
    parts = []
    for name, (df, headers, order) in files.items():
        path = export_file(df, headers, order, f"{root}/{name}")
        parts.append(read_records(spark, path, len(headers)).select(F.lit(name).alias("file"), "record_no", "fields"))
    return parts[0].unionByName(parts[1])


def report_display(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The report as people read it: sorted by sub-department, display headers, formatted UPCs and margins."""
    return report_plans.present(report_plans.report_order(_report(spark, source_dir, as_of)))


# --- zero movers and store views over the report ----------------------------

def zero_movers(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.zero_movers(_report(spark, source_dir, as_of), as_of)


def zero_mover_ab_margins(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.zero_mover_ab_margins(_inventory(spark, source_dir), as_of)


def zero_movers_by_department(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.zero_movers_by_department(_report(spark, source_dir, as_of))


def store_zero_movers(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.store_zero_movers(_inventory(spark, source_dir), as_of)


def margin_by_sub_dept(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.margin_by_sub_dept(_report(spark, source_dir, as_of))


def negative_margin_items(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.negative_margin_items(_report(spark, source_dir, as_of))


def retail_spread_across_stores(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.retail_spread_across_stores(_report(spark, source_dir, as_of))


def supplier_mismatch_across_stores(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.supplier_mismatch_across_stores(_report(spark, source_dir, as_of))


def tax_status_counts(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.tax_status_counts(_report(spark, source_dir, as_of))


def assortment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.assortment_gaps(_inventory(spark, source_dir))


def store_overlap_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.store_overlap_counts(_inventory(spark, source_dir))


def discontinued_still_selling(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return store_plans.discontinued_still_selling(_inventory(spark, source_dir), as_of)


def supplier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.supplier_summary(_inventory(spark, source_dir))


def family_line_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.family_line_summary(_inventory(spark, source_dir), read_source(spark, source_dir, "family_lines"))


def last_sale_month_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.last_sale_month_counts(_inventory(spark, source_dir))


def department_store_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.department_store_counts(_inventory(spark, source_dir))


def store_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.store_price_index(_inventory(spark, source_dir))


def linked_item_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_plans.linked_item_targets(_inventory(spark, source_dir))


# --- catalog checks ----------------------------------------------------------

def upc_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.upc_collisions(_inventory(spark, source_dir))


def duplicate_scan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_scan_codes(_inventory(spark, source_dir))


def dangling_family_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dangling_family_keys(_inventory(spark, source_dir), read_source(spark, source_dir, "family_lines"))


def orphan_tax_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_tax_links(_inventory(spark, source_dir), read_source(spark, source_dir, "item_tax_links"))


def suspect_sale_dates(spark: SparkSession, source_dir: str, as_of: Day = None, floor: Day = None) -> DataFrame:
    return checks.suspect_sale_dates(_inventory(spark, source_dir), as_of, as_date(floor) if floor else checks.DEFAULT_FLOOR)


def second_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.second_offers(_inventory(spark, source_dir))


def supplier_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.supplier_name_variants(_inventory(spark, source_dir), _sheet(spark, source_dir))


def sub_dept_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sub_dept_name_conflicts(_inventory(spark, source_dir))


def scan_code_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.scan_code_shapes(_inventory(spark, source_dir))


# --- price sheets and the audit ---------------------------------------------

def price_sheet_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the received lines into the table of current lines and return its new version."""
    table = job_location(spark, "current_sheet_lines", source=source_dir)
    received, current = _sheet(spark, source_dir), latest_table(spark, table)
    merged = sheets.price_sheet_upsert(received if current is None else current.unionByName(received))
    return spark.read.parquet(publish_version(merged, table))


def price_sheet_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation of every line; invalid lines go to a quarantine table with their reason, valid ones to the table to be audited."""
    sheet = _sheet(spark, source_dir)
    checked = sheet.withColumn("reason", sheets.validation_reason())
    _keep(spark, checked.where("reason IS NOT NULL"), "price_sheet_quarantine", source_dir)
    _keep(spark, checked.where("reason IS NULL").drop("reason"), "price_sheet_to_audit", source_dir)
    return sheets.price_sheet_validation(sheet)


def new_item_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records for the new items on vendor sheets, written as a table.

    Where the vendor names no sub-department, one is suggested from buyers' earlier
    decisions.  How many withheld decisions are suggested rightly goes to a table of its own.
    """
    from pyspark.sql import functions as F

    from shelfwise.plans import models

    decisions = spark.read.schema(SUB_DEPT_DECISIONS).parquet(source_path(source_dir, "sub_dept_decisions"))
    _keep(spark, models.decision_accuracy(decisions), "new_item_setup_accuracy", source_dir)
    items = models.suggest_from_decisions(stage(sheets.new_items(_sheet(spark, source_dir), _inventory(spark, source_dir)), "new-items"), decisions)
    source = F.when(F.col("sub_dept").isNull(), "learned").otherwise("vendor")
    records = items.withColumns({"sub_dept_source": source, "sub_dept": F.coalesce("sub_dept", "predicted_sub_dept")})
    return _keep(spark, records.drop("predicted_sub_dept"), "new_item_setup", source_dir)


def late_sheet_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheets.late_sheet_lines(_sheet(spark, source_dir))


def resent_sheet_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheets.resent_sheet_changes(_sheet(spark, source_dir))


def effective_proposed_retail(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return sheets.effective_proposed_retail(_sheet(spark, source_dir), as_of)


def audit_vendor_summary(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return audit_plans.audit_vendor_summary(_current_audit(spark, source_dir, as_of))


def audit_margin_drops(spark: SparkSession, source_dir: str, as_of: Day = None, drop: float = 0.05) -> DataFrame:
    return audit_plans.audit_margin_drops(_current_audit(spark, source_dir, as_of), drop)


def audit_unmatched_lines(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    report = _report(spark, source_dir, as_of)
    audit = audit_plans.current_price_audit(report, _sheet(spark, source_dir))
    return audit_plans.audit_unmatched_lines(audit, report)


def case_pack_changes(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return audit_plans.case_pack_changes(_current_audit(spark, source_dir, as_of))


def proposed_attribute_changes(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return audit_plans.proposed_attribute_changes(_current_audit(spark, source_dir, as_of))


def cost_change_by_vendor(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    return audit_plans.cost_change_by_vendor(_current_audit(spark, source_dir, as_of))


def source_quality_counts(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Defect counts of the sources; each run's counts are also kept in a history table by run date."""
    from pyspark.sql import functions as F

    cat = load_catalog(spark, source_dir)
    day = as_date(as_of)
    counts = checks.source_quality_counts(cat.inventory, cat.tax_links, cat.family_lines, cat.price_sheet, day)
    history = job_location(spark, "source_quality_history", source=source_dir)
    (
        counts.withColumn("run_date", F.lit(day))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(history)
    )
    return spark.read.parquet(history).where(F.col("run_date") == F.lit(day)).select("table_name", "check_name", "n")


# --- what to do about offers, prices and taxes -----------------------------------

def federal_tax_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return proposals.federal_tax_conflicts(_inventory(spark, source_dir), read_source(spark, source_dir, "item_tax_links"))


def cheaper_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    return proposals.cheaper_offers(_inventory(spark, source_dir))


def price_change_file(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The Alberta records that change by vendor proposals due on ``as_of``, written as a table to load into the store system."""
    cat, day = load_catalog(spark, source_dir), as_date(as_of)
    report = report_plans.item_report(cat.inventory, cat.tax_links, cat.family_lines, day, with_item_key=True)
    return _keep(spark, proposals.price_change_file(report, cat.price_sheet, day), "price_change_file", source_dir, as_of=day)


# --- loading, publishing and the monthly run ----------------------------------

def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every source into a typed table, quarantining rows that break the declared schema.

    A rerun replaces the previous load.  Counts come from the written
    tables, whose row counts Parquet keeps in its footers.
    """
    from pyspark.sql import functions as F

    from shelfwise.schemas import SOURCES
    from shelfwise.sources.ingest import accepted, enforce_schema, rejected

    root = job_location(spark, "source_ingest", source=source_dir)
    parts = []
    for name, schema in SOURCES.items():
        annotated = enforce_schema(spark.read.parquet(source_path(source_dir, name)), schema)
        accepted(annotated).write.mode("overwrite").parquet(f"{root}/typed/{name}")
        rejected(annotated).write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        written = spark.read.parquet(f"{root}/typed/{name}").select(F.lit(1).alias("w"), F.lit(0).alias("r"))
        refused = spark.read.parquet(f"{root}/quarantine/{name}").select(F.lit(0).alias("w"), F.lit(1).alias("r"))
        parts.append(
            written.unionByName(refused).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_rejected"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_report_publish(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Publish the ``as_of`` month of the report snapshot table and return that month as published."""
    from shelfwise.plans.publish import publish_month

    table = job_location(spark, "report_snapshots", source=source_dir)
    return publish_month(spark, _report(spark, source_dir, as_of), table, as_of)


def report_all_months(spark: SparkSession, source_dir: str, first_month: Day = None, last_month: Day = None, as_of: Day = None) -> DataFrame:
    """Every published month from ``first_month`` to ``last_month`` as one table, to follow items from month to month.

    The month of ``as_of`` shows the inventory, the next one the inventory after its changes.  The first
    is then published anew, as after a correction, which leaves each of its rows once.
    """
    from shelfwise.plans.publish import publish_month, read_months

    cat = load_catalog(spark, source_dir)
    table = job_location(spark, "report_all_months", source=source_dir)
    changed = stage(changes.apply_changes(cat.inventory, _changes(spark, source_dir)), "inventory")
    day = as_date(as_of)
    next_month = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    for inventory, month in ((cat.inventory, day), (changed, next_month), (cat.inventory, day)):
        publish_month(spark, report_plans.item_report(inventory, cat.tax_links, cat.family_lines, month), table, month)
    return read_months(spark, table, first_month, last_month).select("report_year", "report_month", *report_plans.report_columns())


def monthly_run(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """The monthly run: publish the report month, export it, quarantine invalid sheet lines, audit the valid ones, summarise.

    Every step replaces its own output, so a run stopped part way is simply
    started again.  Returns one summary row.
    """
    from pyspark.sql import functions as F

    from shelfwise.functions.dates import period_label
    from shelfwise.plans.publish import export_csv, publish_month

    day = as_date(as_of)
    cat = load_catalog(spark, source_dir)
    root = job_location(spark, "monthly_run", source=source_dir)
    report = publish_month(
        spark, report_plans.item_report(cat.inventory, cat.tax_links, cat.family_lines, day), f"{root}/report_snapshots", day
    )
    export_csv(report_plans.present(report_plans.report_order(report)), f"{root}/exports/{day:%Y-%m}/report", mode="overwrite")

    validated = cat.price_sheet.withColumn("reason", sheets.validation_reason())
    validated.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{root}/quarantine/{day:%Y-%m}")
    current = audit_plans.current_lines(cat.price_sheet).where(sheets.validation_reason().isNull())
    audit = audit_plans.price_audit(report, current)
    audit.write.mode("overwrite").parquet(f"{root}/audits/{day:%Y-%m}")
    audit = spark.read.parquet(f"{root}/audits/{day:%Y-%m}")
    export_csv(audit_plans.present_audit(audit.orderBy("sheet_id", "line_no")), f"{root}/exports/{day:%Y-%m}/audit", mode="overwrite")

    one = F.lit(1)
    counts = (
        report.select(F.lit("r").alias("k"), (F.col("zero_mover") == "Yes").alias("flag"))
        .unionByName(audit.select(F.lit("a").alias("k"), F.col("matched").alias("flag")))
        .unionByName(
            spark.read.parquet(f"{root}/quarantine/{day:%Y-%m}").select(F.lit("q").alias("k"), F.lit(True).alias("flag"))
        )
    )
    return counts.agg(
        period_label(day).alias("run_label"),
        F.count(F.when(F.col("k") == "r", one)).alias("report_rows"),
        F.count(F.when((F.col("k") == "r") & F.col("flag"), one)).alias("zero_movers"),
        F.count(F.when(F.col("k") == "a", one)).alias("audit_lines"),
        F.count(F.when((F.col("k") == "a") & F.col("flag"), one)).alias("matched_lines"),
        F.count(F.when(F.col("k") == "q", one)).alias("invalid_lines"),
    )


# --- changes to the inventory ---------------------------------------------------

def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(INVENTORY_CHANGES).parquet(source_path(source_dir, "inventory_changes"))


def inventory_change_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inventory with a month of changes applied, published as the next version of its table."""
    changed = changes.apply_changes(_inventory(spark, source_dir), _changes(spark, source_dir))
    return spark.read.parquet(publish_version(changed, job_location(spark, "inventory", source=source_dir)))


def offer_history(spark: SparkSession, source_dir: str, opened_at: dt.datetime = changes.OPENED_AT) -> DataFrame:
    """Which offer applied to an item in a store from when to when, written as a table.

    The first run opens the history with the inventory's offers.  Each run adds the changes that it finds to
    those of earlier runs, which needn't be delivered again.
    """
    table = job_location(spark, "offer_events", source=source_dir, opened_at=opened_at)
    known = latest_table(spark, table)
    events = changes.opening_offers(_inventory(spark, source_dir), opened_at) if known is None else known
    events = spark.read.parquet(publish_version(changes.add_changes(events, _changes(spark, source_dir), opened_at), table))
    return _keep(spark, changes.offer_versions(events), "offer_history", source_dir, opened_at=opened_at)


# --- streaming ---------------------------------------------------------------

def _stream_root(spark: SparkSession, job: str, source_dir: str, **params: object) -> str:
    return job_location(spark, job, source=source_dir, **params)


def inventory_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-sold row per scan code, maintained by a streaming job over the inventory source."""
    from shelfwise.streaming import jobs as streams

    return streams.inventory_stream_latest(
        spark, stream_path(source_dir, "inventory_master"), _stream_root(spark, "inventory_stream_latest", source_dir)
    )


def store_tax_stream_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-store tax status maintained by a streaming job over the tax links."""
    from shelfwise.streaming import jobs as streams

    return streams.store_tax_stream_status(
        spark,
        stream_path(source_dir, "item_tax_links"),
        _inventory(spark, source_dir),
        _stream_root(spark, "store_tax_stream_status", source_dir),
    )


def sheet_arrivals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily received lines per vendor, maintained by a streaming job over the sheet lines."""
    from shelfwise.streaming import jobs as streams

    return streams.sheet_arrivals_daily(
        spark, stream_path(source_dir, "price_sheet_lines"), _stream_root(spark, "sheet_arrivals_daily", source_dir)
    )


def live_item_report(spark: SparkSession, source_dir: str, as_of: Day = "2025-12-01") -> DataFrame:
    """The item report, kept up to date by a streaming job over the changes to the inventory."""
    from shelfwise.streaming import jobs as streams

    cat, day = load_catalog(spark, source_dir), as_date(as_of)
    return streams.live_item_report(
        spark, stream_path(source_dir, "inventory_changes"), cat.inventory, cat.tax_links, cat.family_lines, day, _stream_root(spark, "live_item_report", source_dir, as_of=day)
    )


def price_sheet_stream_audit(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    """Current audited row per sheet line, maintained by a streaming job over the sheet lines.

    The report side is built once for the run and kept as a lookup table so
    every micro-batch audits against the same report.
    """
    from shelfwise.streaming import jobs as streams

    day = as_date(as_of)
    root = _stream_root(spark, "price_sheet_stream_audit", source_dir, as_of=day)
    report = _report(spark, source_dir, day)
    return streams.price_sheet_stream_audit(spark, stream_path(source_dir, "price_sheet_lines"), report, root)


# --- item groups ---------------------------------------------------------------

def linked_item_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import groups

    return groups.linked_item_groups(_inventory(spark, source_dir))


def duplicate_item_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import groups

    return groups.duplicate_item_groups(_inventory(spark, source_dir))


# --- approximate and sampled views ------------------------------------------------

def approx_distinct_codes_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import approx

    return approx.approx_distinct_codes_by_department(_inventory(spark, source_dir))


def approx_margin_quantiles(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    from shelfwise.plans import approx

    return approx.approx_margin_quantiles(_report(spark, source_dir, as_of))


def approx_top_suppliers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    from shelfwise.plans import approx

    return approx.approx_top_suppliers(_inventory(spark, source_dir), k)


def sample_items_by_department(spark: SparkSession, source_dir: str, as_of: Day = None, fraction: float = 0.02, seed: int = 20251101) -> DataFrame:
    from shelfwise.plans import approx

    return approx.sample_items_by_department(_report(spark, source_dir, as_of), fraction, seed)


# --- suggestions, scores and near duplicates ------------------------------------

def margin_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import models

    return models.margin_anomaly_flags(_inventory(spark, source_dir))


def retail_price_suggestion(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    from shelfwise.plans import models

    return models.retail_price_suggestion(_inventory(spark, source_dir), _current_audit(spark, source_dir, as_of))


def sub_dept_suggestion(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    from shelfwise.plans import models

    audit = _current_audit(spark, source_dir, as_of)
    unmatched = audit.where(~audit["matched"])
    return models.sub_dept_suggestion(_inventory(spark, source_dir), unmatched)


def discontinue_risk_scores(spark: SparkSession, source_dir: str, as_of: Day = None) -> DataFrame:
    from shelfwise.plans import models

    return models.discontinue_risk_scores(_inventory(spark, source_dir), as_of)


def item_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import similar

    return similar.item_near_duplicates(_inventory(spark, source_dir))
