"""New items on vendor sheets, and the merged tables of sheet lines, on made-up lines worked out by hand."""

import datetime as dt
from decimal import Decimal

from shelfwise import jobs


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def _line(line_id, day, upc, line_no=None, **more):
    return dict(line_id=line_id, sheet_id=1, line_no=line_no or line_id, received_at=dt.datetime(2025, 3, day), upc=upc, vendor="V", **more)


def test_records_have_a_known_sub_department(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = jobs.new_item_setup(spark, source)
    known = spark.read.parquet(f"{source}/sub_dept_decisions.parquet").select("sub_dept").distinct()
    assert got.count() == got.select("scan_code").distinct().count() > 0
    assert got.where("sub_dept_source = 'learned'").join(known, "sub_dept", "left_anti").isEmpty()
    accuracy = spark.read.parquet(jobs.job_location(spark, "new_item_setup_accuracy", source=source)).first()
    assert accuracy.n_withheld > 0 and accuracy.share_right >= 0.8
