"""Published months as any reader sees them, also after runs that stopped, and histories fed in several deliveries."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise import jobs
from shelfwise.plans.report import item_report
from shelfwise.schemas import INVENTORY_CHANGES, INVENTORY_MASTER
from tests.compare import shuffled_bytes, spark_rows


def report(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "scan_code string")


def plain(spark, table):
    return sorted((r.report_year, r.report_month, r.scan_code) for r in spark.read.parquet(table).collect())


def test_published_months_follow_the_inventory(spark, data_dir):
    source = f"{data_dir}/odd"
    months = jobs.report_all_months(spark, source)
    november = jobs.item_report(spark, source, "2025-11-01")
    assert spark_rows(months.where("report_month = 11").select(*november.columns)) == spark_rows(november)
    changed = jobs.inventory_change_apply(spark, source).selectExpr("coalesce(inv_scancode, '') AS scan_code").distinct()
    assert months.where("report_month = 12").select("scan_code").exceptAll(changed).count() == 0
    assert months.where("report_month = 12").count() == changed.count()
    assert jobs.report_all_months(spark, source, last_month="2025-11-30").count() == november.count()


def test_offer_history_grows_with_each_delivery(spark, tmp_path):
    def write(folder, name, schema, given):
        spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in given], schema).write.mode("overwrite").parquet(f"{tmp_path}/{folder}/{name}.parquet")

    def change(number, day, pk, cost, op="U"):
        return dict(chg_pk=number, chg_at=dt.datetime(2025, 11, day), chg_op=op, inv_pk=pk, inv_cpk=1, inv_sto_fk=12, inv_lastcost=Decimal(cost))

    stock = [dict(inv_pk=pk, inv_cpk=1, inv_sto_fk=12, inv_lastcost=Decimal(1)) for pk in (1, 2)]
    first, second = [change(1, 9, 1, 3), change(2, 5, 3, 4)], [change(3, 6, 1, 2), change(4, 8, 3, 4, "D"), change(1, 9, 1, 3)]
    for folder in ("once", "twice"):
        write(folder, "inventory_master", INVENTORY_MASTER, stock)
    write("once", "inventory_changes", INVENTORY_CHANGES, first + second)
    write("twice", "inventory_changes", INVENTORY_CHANGES, first)
    assert jobs.offer_history(spark, f"{tmp_path}/twice").count() == 4
    write("twice", "inventory_changes", INVENTORY_CHANGES, second)
    got = spark_rows(jobs.offer_history(spark, f"{tmp_path}/twice"))
    assert got == spark_rows(jobs.offer_history(spark, f"{tmp_path}/once")) and sum(got.values()) == 5


def test_a_report_shuffles_the_texts_of_its_rows_twice_at_most(spark):
    # Made-up items: long texts that don't compress, one row each.
    fixed = {"inv_pk": "id", "inv_cpk": "1", "inv_sto_fk": "12", "inv_scancode": "id", "inv_fml_fk": "id", "inv_fml_cfk": "1"}
    text = "concat_ws('', transform(sequence(1, 10), i -> base64(unhex(sha2(concat(id, ' ', i), 256)))))"
    values = fixed | {"inv_name": text}
    inventory = spark.range(2000).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in INVENTORY_MASTER])
    taxes = spark.range(2000).selectExpr("id AS ilt_pk", "id AS ilt_inv_fk", "1 AS ilt_inv_cfk", "12 AS ilt_sto_fk", "2 AS ilt_tax_fk")
    lines = spark.range(2000).selectExpr("id AS fml_pk", "1 AS fml_cpk", "'line' AS fml_name")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        written = shuffled_bytes(item_report(inventory, taxes, lines, "2025-12-01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 440 * 2000 < written < 2.5 * 440 * 2000
