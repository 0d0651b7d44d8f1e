"""Streaming jobs over source folders that receive new Parquet files.

``source`` is a folder that receives Parquet files of one catalog source, or a
path pattern (see ``shelfwise.sources.catalog.stream_path``);
``root`` is the job's own folder for its checkpoint, changelog and current table.  Each
function processes every file available now and returns the current result;
calling it again later processes only the files that arrived since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import REPORTED_STORES, Store
from shelfwise.functions.codes import blank
from shelfwise.functions.dates import sale_date
from shelfwise.functions.tax import tax_status
from shelfwise.operators.choose import latest_first
from shelfwise.operators.offers import ITEM_KEY
from shelfwise.plans.audit import CURRENT_AUDIT_COLUMNS, SHEET_LINE_KEY, audit_with_lookup, report_lookup
from shelfwise.plans.changes import STOCK_KEY, apply_changes
from shelfwise.plans.report import item_report, report_columns
from shelfwise.schemas import INVENTORY_CHANGES, INVENTORY_MASTER, ITEM_TAX_LINKS, PRICE_SHEET_LINES
from shelfwise.sources.tables import latest_table, stage
from shelfwise.streaming.changelog import BATCH, changelog_writer, merge_changelog, run_to_completion


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def inventory_stream_latest(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Most recently sold inventory row per scan code, maintained as rows arrive.

    State per scan code is the best row so far and the row count; both
    merge associatively, so arrival order and batching do not matter.
    """
    rows = _stream(spark, source, INVENTORY_MASTER, files_per_batch).select(
        blank("inv_scancode").alias("scan_code"), sale_date("sil_lastsold").alias("last_sold"), *ITEM_KEY, "inv_sto_fk"
    )
    best = F.struct(*latest_first("last_sold"), "inv_pk", "inv_cpk", "inv_sto_fk", "last_sold")
    agg = rows.groupBy("scan_code").agg(F.min(best).alias("b"), F.count(F.lit(1)).alias("n_rows"))
    out = agg.select("scan_code", "b.inv_pk", "b.inv_cpk", "b.inv_sto_fk", "b.last_sold", "n_rows")
    run_to_completion(out, f"{root}/checkpoint", changelog_writer(f"{root}/changelog"))
    return merge_changelog(spark, root, ["scan_code"])


def store_tax_stream_status(
    spark: SparkSession,
    source: str,
    inventory: DataFrame,
    root: str,
    stores: Sequence[Store] = REPORTED_STORES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-store tax status of every inventory item, kept current as tax links arrive.

    State per item is its set of codes per store (bounded by the code list),
    so a repeated link changes nothing.
    """
    links = _stream(spark, source, ITEM_TAX_LINKS, files_per_batch).where(F.col("ilt_sto_fk").isin([s.key for s in stores]))
    agg = links.groupBy(F.col("ilt_inv_fk").alias("inv_pk"), F.col("ilt_inv_cfk").alias("inv_cpk")).agg(
        *[F.collect_set(F.when(F.col("ilt_sto_fk") == s.key, F.col("ilt_tax_fk"))).alias(f"{s.prefix}_codes") for s in stores]
    )
    run_to_completion(agg, f"{root}/checkpoint", changelog_writer(f"{root}/changelog"))
    codes = merge_changelog(spark, root, ITEM_KEY)
    items = inventory.select(*ITEM_KEY).distinct()
    return items.join(codes, ITEM_KEY, "left").select(
        *ITEM_KEY, *[tax_status(F.col(f"{s.prefix}_codes"), s.labels()).alias(f"{s.prefix}_tax") for s in stores]
    )


def sheet_arrivals_daily(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Received sheet lines per vendor and day, every version and every late line counted."""
    lines = _stream(spark, source, PRICE_SHEET_LINES, files_per_batch).withColumn("received_day", F.to_date("received_at"))
    agg = lines.groupBy("vendor", "received_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.collect_set("sheet_id").alias("sheets"),
        F.count(F.when(F.col("effective_date") < F.col("received_day"), F.lit(1))).alias("n_late"),
    )
    run_to_completion(agg, f"{root}/checkpoint", changelog_writer(f"{root}/changelog"))
    view = merge_changelog(spark, root, ["vendor", "received_day"])
    return view.select("vendor", "received_day", "n_lines", F.size("sheets").cast("bigint").alias("n_sheets"), "n_late")


def price_sheet_stream_audit(
    spark: SparkSession,
    source: str,
    report: DataFrame,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Audit sheet lines as they arrive, keeping one current audited row per sheet line.

    The state keeps the newest version of each line (latest received_at,
    then larger line_id), so an older version arriving late never replaces
    a newer one.  Each batch audits only the lines whose current version
    changed, against a report that stays fixed for the run; the report is
    cut to one row per lookup key once, before the stream starts.
    """
    lines = _stream(spark, source, PRICE_SHEET_LINES, files_per_batch)
    others = [c for c in lines.columns if c not in SHEET_LINE_KEY]
    newest = lines.groupBy(*SHEET_LINE_KEY).agg(F.max(F.struct("received_at", "line_id", *[c for c in others if c not in ("received_at", "line_id")])).alias("v"))
    current = newest.select(*SHEET_LINE_KEY, *[F.col(f"v.{c}").alias(c) for c in others])
    lookup_path = f"{root}/report_lookup"
    report_lookup(report).write.mode("overwrite").parquet(lookup_path)
    fixed = spark.read.parquet(lookup_path)

    def audit(batch: DataFrame) -> DataFrame:
        return audit_with_lookup(fixed, batch.select(*PRICE_SHEET_LINES.fieldNames())).select(*CURRENT_AUDIT_COLUMNS)

    run_to_completion(current, f"{root}/checkpoint", changelog_writer(f"{root}/changelog", audit))
    return merge_changelog(spark, root, SHEET_LINE_KEY).select(*CURRENT_AUDIT_COLUMNS)


def live_item_report(
    spark: SparkSession,
    source: str,
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    as_of: dt.date,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The item report over ``inventory`` and all changes that have arrived, in whatever order.

    Every micro-batch is kept, and the inventory is always the opening one with the last change of each item and
    store applied, so late and repeated changes do no harm.  A batch can alter only the rows of scan codes that its items
    have or had; these rows are built anew from all items that share the codes.  A code that no item has any more is
    noted as no longer shown.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{root}/changes/{BATCH}={batch_id}")
        arrived = session.read.parquet(f"{root}/changes").where(F.col(BATCH) <= batch_id)
        # Which items are concerned takes only their codes; only those items' whole rows are brought up to date.
        coded = [*STOCK_KEY, "inv_scancode"]
        now = stage(apply_changes(inventory.select(*coded), arrived.select(*coded, "chg_at", "chg_pk", "chg_op")), "item-codes")
        items = stage(batch.select(*ITEM_KEY).distinct(), "changed-items")
        had = inventory.select(*ITEM_KEY, "inv_scancode").unionByName(arrived.select(*ITEM_KEY, "inv_scancode"))
        had = had.unionByName(now.select(*ITEM_KEY, "inv_scancode")).join(items, ITEM_KEY, "left_semi")
        codes = stage(had.select(blank("inv_scancode").alias("scan_code")).distinct(), "changed-codes")
        sharing = stage(now.join(codes, blank("inv_scancode") == F.col("scan_code"), "left_semi").select(*ITEM_KEY).distinct(), "items-with-codes")
        rows = stage(apply_changes(inventory.join(sharing, ITEM_KEY, "left_semi"), arrived.join(sharing, ITEM_KEY, "left_semi")), "inventory")
        report = item_report(rows, tax_links, family_lines, as_of).withColumn("shown", F.lit(True))
        return codes.join(report, "scan_code", "left")

    if latest_table(spark, f"{root}/current") is None:
        opening = item_report(inventory, tax_links, family_lines, as_of).withColumn("shown", F.lit(True))
        opening.write.mode("overwrite").parquet(f"{root}/changelog/{BATCH}=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        rebuild(batch, batch_id).write.mode("overwrite").parquet(f"{root}/changelog/{BATCH}={batch_id}")

    run_to_completion(_stream(spark, source, INVENTORY_CHANGES, files_per_batch), f"{root}/checkpoint", write, output_mode="append")
    return merge_changelog(spark, root, ["scan_code"]).where("shown").select(*report_columns())
