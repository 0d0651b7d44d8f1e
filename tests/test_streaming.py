"""Streaming jobs fed in several files and restarted part way equal the batch results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans.audit import CURRENT_AUDIT_COLUMNS, current_lines, current_price_audit
from shelfwise.plans.changes import apply_changes
from shelfwise.plans.report import item_report, latest_per_scan_code
from shelfwise.plans.stores import store_tax_status
from shelfwise.sources.catalog import load_catalog
from shelfwise.streaming import jobs as streams
from tests.compare import spark_rows


def _feed(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separately arriving files."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        piece.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def catalog(spark, data_dir):
    return load_catalog(spark, f"{data_dir}/odd")


def test_inventory_stream_latest_restart(spark, catalog):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = catalog.inventory.randomSplit([1.0, 1.0], seed=5)
    _feed(first, src, 2)
    streams.inventory_stream_latest(spark, src, root, files_per_batch=1)
    _feed(second, src, 2)
    got = streams.inventory_stream_latest(spark, src, root, files_per_batch=1)
    expected = latest_per_scan_code(catalog.inventory).select(*got.columns)
    assert spark_rows(got) == spark_rows(expected)


def test_store_tax_stream_status(spark, catalog):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(catalog.tax_links.unionByName(catalog.tax_links.limit(50)), src, 3)
    got = streams.store_tax_stream_status(spark, src, catalog.inventory, root, files_per_batch=1)
    assert spark_rows(got) == spark_rows(store_tax_status(catalog.inventory, catalog.tax_links))


def test_price_sheet_stream_audit_late_versions(spark, catalog):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sheet = catalog.price_sheet
    # Newest versions arrive first and the older versions later: they must not win.
    newest = current_lines(sheet)
    older = sheet.join(newest.select("line_id"), "line_id", "left_anti")
    _feed(newest, src, 2)
    _feed(older, src, 2)
    report = item_report(catalog.inventory, catalog.tax_links, catalog.family_lines)
    got = streams.price_sheet_stream_audit(spark, src, report, root, files_per_batch=1)
    expected = current_price_audit(report, sheet).select(*CURRENT_AUDIT_COLUMNS)
    assert spark_rows(got) == spark_rows(expected)


def test_sheet_arrivals_daily(spark, catalog, data_dir):
    from pyspark.sql import functions as F

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(catalog.price_sheet, src, 3)
    got = streams.sheet_arrivals_daily(spark, src, root, files_per_batch=1)
    day = F.to_date("received_at")
    expected = catalog.price_sheet.groupBy("vendor", day.alias("received_day")).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("sheet_id").alias("n_sheets"),
        F.count(F.when(F.col("effective_date") < day, 1)).alias("n_late"),
    )
    assert spark_rows(got) == spark_rows(expected)


def test_streams_read_a_source_of_one_file_or_of_many(spark, catalog, data_dir):
    many = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(catalog.inventory, f"{many}/inventory_master.parquet", 3)
    _feed(catalog.tax_links, f"{many}/item_tax_links.parquet", 2)
    for folder in (f"{data_dir}/odd", many):
        got = jobs.inventory_stream_latest(spark, folder)
        assert spark_rows(got) == spark_rows(latest_per_scan_code(catalog.inventory).select(*got.columns))
    assert spark_rows(jobs.store_tax_stream_status(spark, many)) == spark_rows(store_tax_status(catalog.inventory, catalog.tax_links))


def test_live_item_report_equals_the_report_built_afterwards(spark, data_dir, tmp_path):
    source, day = load_catalog(spark, f"{data_dir}/odd"), dt.date(2025, 12, 1)
    changes = spark.read.parquet(f"{data_dir}/odd/inventory_changes.parquet")
    fixed = (source.inventory, source.tax_links, source.family_lines, day, f"{tmp_path}/live", 1)

    def live():
        return spark_rows(streams.live_item_report(spark, f"{tmp_path}/changes", *fixed))

    def built(arrived):
        return spark_rows(item_report(apply_changes(source.inventory, arrived), source.tax_links, source.family_lines, day))

    # The later changes first; the second delivery repeats some of the first.
    late = changes.where("chg_at >= '2025-11-20'")
    _feed(late, f"{tmp_path}/changes", 2)
    assert live() == built(late)
    changes.where("chg_at < '2025-11-25'").coalesce(1).write.mode("append").parquet(f"{tmp_path}/changes")
    assert live() == built(changes)
    assert live() == built(changes)


def test_live_item_report_updates_only_items_that_changes_concern(spark, data_dir, tmp_path, monkeypatch):
    source, staged, sizes = load_catalog(spark, f"{data_dir}/odd"), streams.stage, {}

    def stage(df, name="table"):
        out = staged(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(streams, "stage", stage)
    # Made-up change: one item gets another name.
    item = source.inventory.where("inv_scancode > ''").orderBy("inv_scancode", "inv_pk", "inv_cpk", "inv_sto_fk").limit(1)
    change = item.selectExpr("1L AS chg_pk", "TIMESTAMP_NTZ '2025-11-20 10:00:00' AS chg_at", "'U' AS chg_op", "*").withColumn("inv_name", F.lit("renamed"))
    change.coalesce(1).write.parquet(f"{tmp_path}/changes")
    streams.live_item_report(spark, f"{tmp_path}/changes", source.inventory, source.tax_links, source.family_lines, dt.date(2025, 12, 1), f"{tmp_path}/live")
    assert 0 < sizes["inventory"] < 0.1 * source.inventory.count()
