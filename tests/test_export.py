"""The exported report and audit files as a spreadsheet reads them."""

import csv
import io
from pathlib import Path

from shelfwise import jobs
from shelfwise.functions.money import format_percent
from shelfwise.session import job_location


def parts(folder):
    return "".join(p.read_bytes().decode() for p in sorted(Path(folder).glob("part-*")))


def test_report_and_audit_files(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {(r.file, r.record_no): r.fields for r in jobs.store_report_csv_export(spark, source).collect()}
    report = sorted(jobs.item_report(spark, source).collect(), key=lambda r: (r.sub_dept.encode(), r.scan_code.encode()))
    head = got["report", 0]
    assert len(head) == 33 and head[:2] == ["UPC", "Brand"] and head[12:17] == ["Alberta Cost", "Alberta Retail", "Alberta Margin", "Alberta Supplier", "Alberta Order Code"] and head[23] == "Victoria Code"
    assert sum(f == "report" for f, _ in got) == len(report) + 1
    for i, row in enumerate(report, 1):
        fields = got["report", i]
        assert fields[1:4] == [row.brand, row.name, row.size] and fields[10] == str(row.last_sold or "") and fields[12] == ("" if row.ab_cost is None else f"{row.ab_cost:.4f}")
    folder = job_location(spark, "store_report_csv_export", source=source, as_of="2025-11-01")
    for name in ("report", "audit"):
        records = list(csv.reader(io.StringIO(parts(f"{folder}/{name}"), newline="")))
        assert records == [got[name, i] for i in range(sum(f == name for f, _ in got))]
    assert got["audit", 0][:3] == ["Vendor", "UPC/PLU#", "Brand"] and len(got["audit", 0]) == 26
    assert jobs.monthly_run(spark, source).first().audit_lines == sum(f == "audit" for f, _ in got) - 1


def test_percentages_round_halves_away_from_zero(spark):
    ratios = spark.createDataFrame([(0.125,), (0.12345,), (-0.12345,), (0.28555,), (None,), (-3.0,)], "x double").select(format_percent("x"))
    assert [r[0] for r in ratios.collect()] == ["12.50%", "12.35%", "-12.35%", "28.56%", None, "-300.00%"]
