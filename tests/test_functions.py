"""Column functions on small hand-made values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import (
    cutoff_date,
    format_percent,
    format_upc,
    lookup_key,
    margin,
    period_label,
    scan_code_shape,
    tax_status,
    upc_key,
    zero_mover,
)


def _one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_upc_key(spark):
    df = spark.createDataFrame([(c,) for c in ["0777", "000", "12.5", "1e3", " 0620", "plu-a", "", None, "0"]], "c string")
    got = dict(df.select("c", upc_key("c").alias("u")).collect())
    assert got == {"0777": "777", "000": "0", "12.5": "12.5", "1e3": "1e3", " 0620": " 0620", "plu-a": "plu-a", "": "", None: None, "0": "0"}


def test_lookup_key_blank_never_matches(spark):
    df = spark.createDataFrame([("plu-a",), ("",), (None,), ("00062",)], "c string")
    got = [r.k for r in df.select(lookup_key("c").alias("k")).collect()]
    assert got == ["PLU-A", None, None, "62"]


def test_cutoff_leap_day(spark):
    assert _one(spark, cutoff_date(dt.date(2020, 2, 29))) == dt.date(2019, 2, 28)
    assert _one(spark, cutoff_date(dt.date(2025, 11, 1))) == dt.date(2024, 11, 1)


def test_zero_mover_boundary(spark):
    cutoff = F.lit(dt.date(2019, 3, 15))
    assert _one(spark, zero_mover(F.lit(dt.date(2019, 3, 15)), cutoff)) == "Yes"
    assert _one(spark, zero_mover(F.lit(dt.date(2019, 3, 16)), cutoff)) == "No"
    assert _one(spark, zero_mover(F.lit(None).cast("date"), cutoff)) == "Yes"


def test_margin_rules(spark):
    def dec(v):
        return F.lit(v).cast("decimal(19,4)")

    assert abs(_one(spark, margin(dec(3), dec(5))) - 0.4) < 1e-12
    assert abs(_one(spark, margin(dec(5), dec(4))) + 0.25) < 1e-12
    assert _one(spark, margin(dec(1), dec(0))) is None
    assert _one(spark, margin(F.lit(None).cast("decimal(19,4)"), dec(4))) is None


def test_display_formats(spark):
    df = spark.createDataFrame([(c,) for c in ["4011", "62000000015", "1234567890123", "PLU-A"]], "c string")
    assert [r.f for r in df.select(format_upc("c").alias("f")).collect()] == [
        "0 00000 00401 1", "0 62000 00001 5", "12 34567 89012 3", "PLU-A",
    ]
    pct = spark.createDataFrame([(0.4,), (-0.25,), (None,)], "x double")
    assert [r.p for r in pct.select(format_percent("x").alias("p")).collect()] == ["40.00%", "-25.00%", None]
    assert _one(spark, period_label(dt.date(2020, 3, 15))) == "2020 March"


def test_tax_status_labels(spark):
    df = spark.createDataFrame([([2, 7],), ([7, 2, 2],), ([2, 5, None],), ([],), (None,)], "codes array<int>")
    vic = {2: "GST", 7: "PST"}
    got = [r.t for r in df.select(tax_status(F.col("codes"), vic).alias("t")).collect()]
    assert got == ["GST+PST", "GST+PST", "GST+5", "", ""]


def test_scan_code_shapes(spark):
    codes = ["", None, "4011", "40111", "062000000015", "0620000000151", "123", "12 34", "PLU-A"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.s for r in df.select(scan_code_shape("c").alias("s")).collect()]
    assert got == ["blank", "blank", "plu", "plu", "upc12", "ean13", "digits", "text", "text"]
