"""Snapshot months, typed ingest with quarantine, sheet upserts and plan shapes."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from shelfwise.operators.family import FAMILY_KEY, with_family
from shelfwise.plans.audit import current_lines
from shelfwise.plans.report import item_report, present, report_order
from shelfwise.schemas import ITEM_TAX_LINKS
from shelfwise.session import job_location
from shelfwise.sources.catalog import load_catalog
from shelfwise.sources.ingest import accepted, enforce_schema, rejected
from shelfwise.sources.tables import current_version, publish_version
from tests.compare import spark_rows


def test_stopped_run_leaves_the_previous_version(spark, tmp_path):
    table = f"{tmp_path}/table"
    publish_version(spark.range(3), table)
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=2")  # never completed
    assert spark.read.parquet(current_version(spark, table)).count() == 3
    publish_version(spark.range(5), table)
    assert spark.read.parquet(current_version(spark, table)).count() == 5


def test_ingest_rejects_values_that_a_cast_would_change(spark):
    raw = spark.createDataFrame([(1, 10, 1, 12, 2.0), (2, 11, 1, 12, 2.7)], "ilt_pk long, ilt_inv_fk long, ilt_inv_cfk int, ilt_sto_fk int, ilt_tax_fk double")
    annotated = enforce_schema(raw, ITEM_TAX_LINKS)
    assert [r.ilt_tax_fk for r in accepted(annotated).collect()] == [2]
    assert [(r.ilt_pk, r.reject_reason) for r in rejected(annotated).collect()] == [(2, "type:ilt_tax_fk")]


def test_rows_without_a_family_key_are_spread(spark):
    items = spark.range(8000).selectExpr("id AS inv_pk", "1 AS inv_cpk", "IF(id % 4 = 0, id % 100, NULL) AS inv_fml_fk", "IF(id % 8 < 6, 1, NULL) AS inv_fml_cfk")
    families = spark.range(0, 100, 8).selectExpr("id AS inv_fml_fk", "1 AS inv_fml_cfk", "concat('line ', id) AS family_line")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_family(items, families)
        assert spark_rows(joined) == spark_rows(items.join(families, FAMILY_KEY, "left").select(*joined.columns))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 2 * 8000 / 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_ingest_quarantines_rows_that_break_the_schema(spark):
    # Made-up links as a loose text source: one NULL key, one code that is not a number.
    raw = spark.createDataFrame(
        [("1", "10", "1", "12", "2"), (None, "11", "1", "12", "2"), ("3", "12", "1", "9", "seven"), ("4", "13", "1", "6", None), ("4", "13", "1", "6", None)],
        "ilt_pk string, ilt_inv_fk string, ilt_inv_cfk string, ilt_sto_fk string, ilt_tax_fk string",
    )
    annotated = enforce_schema(raw, ITEM_TAX_LINKS)
    good = accepted(annotated)
    bad = {r.reject_reason for r in rejected(annotated).collect()}
    assert good.schema == ITEM_TAX_LINKS or [f.dataType for f in good.schema] == [f.dataType for f in ITEM_TAX_LINKS]
    assert good.count() == 3
    assert bad == {"null:ilt_pk", "type:ilt_tax_fk"}


def test_upsert_ignores_arrival_order_and_repeats(spark, data_dir):
    sheet = load_catalog(spark, f"{data_dir}/odd").price_sheet
    once = spark_rows(current_lines(sheet))
    shuffled = sheet.unionByName(sheet.sample(0.3, seed=1)).repartition(5)
    assert spark_rows(current_lines(shuffled)) == once


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian_steps(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/sf0.001")
    plan = _plan(item_report(cat.inventory, cat.tax_links, cat.family_lines))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [In(inv_sto_fk" in plan
