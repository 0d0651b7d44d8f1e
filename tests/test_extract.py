"""The multi-store extract and its counts on made-up rows worked out by hand, and the typed load of all sources."""

import datetime as dt
from decimal import Decimal
from itertools import product

from shelfwise import jobs
from shelfwise.plans.report import store_extract
from shelfwise.plans.stores import extract_row_count
from shelfwise.schemas import FAMILY_LINES, INVENTORY_MASTER, ITEM_TAX_LINKS, SOURCES
from tests.compare import spark_rows

SOLD = dt.datetime(2025, 10, 3, 14, 30)
SHARED = {"brd_name": "Brand", "inv_name": "Name", "inv_size": "1 kg", "dpt_name": "Dept", "pi1_description": "20", "pi2_description": "Dry", "inv_memo": "memo", "inv_discontinued": 0}


def table(spark, schema, given):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in given], schema)


def stock(pk, store, code, cost=None, supplier=None, **more):
    offer = {} if cost is None else dict(inv_lastcost=Decimal(cost), sib_baseprice=Decimal(2 * cost), ven_companyname=supplier, ord_supplierstocknumber=f"{supplier}-1", ord_quantityinorderunit=Decimal(6))
    return dict(inv_pk=pk, inv_cpk=1, inv_sto_fk=store, inv_scancode=code, **offer, **more)


def small_catalog(spark):
    described = dict(SHARED, sil_lastsold=SOLD, inv_fml_fk=7, inv_fml_cfk=1)
    inventory = table(spark, INVENTORY_MASTER, [
        stock(1, 12, "0621", 3, "A", **described),
        stock(1, 12, "0621", 3, "A", **described),  # an exact repeat
        stock(1, 9, "0621", 4, "B", **described),
        stock(1, 9, "0621", 5, "C", **described),  # a second offer
        stock(2, 3, None, 9, "Z"),  # only carried by the outlet
    ])
    codes = [(12, 2), (9, None), (9, 2), (9, 5), (9, 7), (9, 7), (3, 2)]
    taxes = table(spark, ITEM_TAX_LINKS, [dict(ilt_pk=i, ilt_inv_fk=1, ilt_inv_cfk=1, ilt_sto_fk=s, ilt_tax_fk=c) for i, (s, c) in enumerate(codes)])
    families = table(spark, FAMILY_LINES, [dict(fml_pk=7, fml_cpk=1, fml_name=n) for n in ("Rice", "RICE", "Rice")] + [dict(fml_pk=7, fml_cpk=2, fml_name="Other")])
    return inventory, taxes, families


def test_extract_combines_every_family_name_offer_and_tax_code(spark):
    extract = store_extract(*small_catalog(spark))
    d = Decimal
    want = {
        ("0621", "Brand", "Name", "1 kg", "Dept", "20", "Dry", family, "memo", 0, SOLD,
         d(3), d(6), "A", "A-1", d(6), 2,
         d(cost), d(2 * cost), supplier, f"{supplier}-1", d(6), gst, pst,
         None, None, None, None, None, None)
        for family, (cost, supplier), gst, pst in product(("Rice", "RICE"), ((4, "B"), (5, "C")), (2, 5), (5, 7))
    }
    want.add((None,) * 30)
    got = [tuple(r) for r in extract.collect()]
    assert len(extract.columns) == 30 and extract.columns[11:24] == [
        "ab_cost", "ab_retail", "ab_supplier", "ab_order_code", "ab_unit", "ab_tax",
        "vic_cost", "vic_retail", "vic_supplier", "vic_order_code", "vic_unit", "vic_gst", "vic_pst",
    ]
    assert len(got) == 17 and set(got) == want


def test_extract_row_count(spark):
    inventory, taxes, families = small_catalog(spark)
    counts = extract_row_count(inventory, store_extract(inventory, taxes, families)).first()
    assert counts.asDict() == {"inventory_rows": 5, "extract_rows": 17, "report_rows": 2}
    none = inventory.limit(0)
    assert tuple(extract_row_count(none, store_extract(none, taxes, families)).first()) == (0, 0, 0)


def test_ingest_keeps_every_source_and_sets_broken_rows_aside(spark, data_dir, tmp_path):
    got = {r.table_name: (r.rows_read, r.rows_written, r.rows_rejected) for r in jobs.source_ingest(spark, f"{data_dir}/odd").collect()}
    sizes = {name: spark.read.parquet(f"{data_dir}/odd/{name}.parquet").count() for name in SOURCES}
    assert got == {name: (n, n, 0) for name, n in sizes.items()}
    # The same sources with store keys as text, one of them not a number.
    for name in SOURCES:
        source = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        if name == "stores":
            source = source.selectExpr("if(sto_pk = 3, 'three', string(sto_pk)) AS sto_pk", *[c for c in source.columns if c != "sto_pk"])
        source.write.parquet(f"{tmp_path}/{name}.parquet")
    again = jobs.source_ingest(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in again.where("table_name = 'stores'").collect()] == [(4, 3, 1)]
    assert spark_rows(again) == spark_rows(again)
