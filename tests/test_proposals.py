"""Cheaper offers, due price changes and tax conflicts on made-up items worked out by hand."""

import datetime as dt
from decimal import Decimal

from shelfwise.plans.proposals import cheaper_offers, federal_tax_conflicts, price_change_file
from shelfwise.plans.report import item_report
from shelfwise.schemas import FAMILY_LINES, INVENTORY_MASTER, ITEM_TAX_LINKS, PRICE_SHEET_LINES


def rows(spark, schema, given):
    types = {f.name: f.dataType.simpleString() for f in schema}
    return spark.createDataFrame([tuple(Decimal(v) if types[n].startswith("decimal") and (v := r.get(n)) is not None else r.get(n) for n in types) for r in given], schema)


def item(pk, store, supplier=None, cost=None, unit=None, **more):
    return dict(inv_pk=pk, inv_cpk=1, inv_sto_fk=store, ven_companyname=supplier, inv_lastcost=cost, ord_quantityinorderunit=unit, **more)


def test_cheaper_offers(spark):
    inventory = rows(spark, INVENTORY_MASTER, [
        item(1, 12, "A", 10, 6), item(1, 12, "B", 8, 6), item(1, 9, "C", 8, 6), item(1, 6, "D", 4, 12),
        item(1, 3, "B", 8, 6), item(1, 3, "B", 8, 6),
        item(2, 12, "A", 10), item(2, 9, "B", 5),  # a missing case pack equals none
        item(3, 12, "A", 10, 1), item(3, 9, None, 5, 1), item(3, 6, "Z", 0, 1), item(3, 3, "Z", -1, 1),  # no real alternatives
        item(4, 12, "A", None, 1), item(4, 9, "B", 5, 1),
    ])
    got = [tuple(r) for r in cheaper_offers(inventory).collect()]
    assert got == [(1, 1, 12, "A", Decimal(10), Decimal(6), Decimal(8), "B", None, 3, 0.2)]


def test_federal_tax_conflicts(spark):
    carried = {1: (12, 9, 6), 2: (12, 9), 3: (12, 9, 6), 4: (12,), 5: (6, 9), 6: (12, 3)}
    inventory = rows(spark, INVENTORY_MASTER, [item(pk, s) for pk, stores in carried.items() for s in (*stores, stores[0])])
    links = [(1, 12, 2), (1, 9, 2), (1, 9, 2), (1, 6, 5), (2, 12, 2), (2, 9, 7), (2, 9, None), (3, 6, 2), (4, 12, 2), (5, 6, 5), (5, 9, 5), (5, 12, 2), (6, 3, 2), (7, 12, 2)]
    taxes = rows(spark, ITEM_TAX_LINKS, [dict(ilt_pk=i, ilt_inv_fk=pk, ilt_inv_cfk=1, ilt_sto_fk=s, ilt_tax_fk=code) for i, (pk, s, code) in enumerate(links)])
    got = {r.inv_pk: tuple(r)[2:] for r in federal_tax_conflicts(inventory, taxes).collect()}
    assert got == {2: (True, False, None), 5: (None, False, True)}


def test_price_change_file(spark):
    inventory = rows(spark, INVENTORY_MASTER, [
        item(1, 12, "Old", 6, 4, inv_scancode="0111", pi1_description="20", pi2_description="Dry", sib_baseprice=10),
        item(2, 12, "Other", 6, 4, inv_scancode="222", pi1_description="20", sib_baseprice=10),
        item(3, 9, "Other", 6, 4, inv_scancode="333"),
    ])

    def line(number, upc, day, **more):
        return dict(line_id=number, sheet_id=more.pop("sheet", number), line_no=1, upc=upc, effective_date=dt.date(2025, 10, day), received_at=dt.datetime(2025, 10, more.pop("received", 1)), **more)

    sheet = rows(spark, PRICE_SHEET_LINES, [
        line(1, "111", 9, new_case_cost=7, new_supplier=" ", new_tax="GST"),
        line(2, "00111", 5, new_case_cost=5, new_unit_retail=14, new_supplier=" New "),
        line(3, "111", 31, new_case_cost=9),  # not due yet
        line(4, "222", 1, sheet=4, new_case_cost=5), line(5, "222", 1, sheet=4, received=2, new_case_cost=-5),  # its current version is invalid
        line(6, "333", 1), line(7, "nowhere", 1, new_case_cost=5), line(8, None, 1), dict(line(9, "111", 1), effective_date=None, new_case_cost=1),
    ])
    none = [spark.createDataFrame([], s) for s in (ITEM_TAX_LINKS, FAMILY_LINES)]
    report = item_report(inventory, *none, with_item_key=True)
    got = {r.scan_code: tuple(r)[1:] for r in price_change_file(report, sheet, "2025-10-30").collect()}
    assert got == {
        "0111": (1, 1, Decimal(7), Decimal(14), 0.5, Decimal(4), " New ", "", "20", "Dry", "GST", 2),
        "333": (3, 1, None, None, None, None, "", "", "", "", "", 1),
    }
