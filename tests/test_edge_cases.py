"""The report and the audit on a small hand-made catalog whose results were worked out by hand.

All rows are made up for the test; each one plants an edge case (blank and
colliding scan codes, same-day ties, sales on the cutoff day, second offers,
zero retail, unlabelled and NULL tax codes, unknown and blank sheet codes).
"""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans.audit import price_audit
from shelfwise.plans.report import item_report, report_order, store_extract
from shelfwise.schemas import FAMILY_LINES, INVENTORY_MASTER, ITEM_TAX_LINKS, PRICE_SHEET_LINES

AS_OF = dt.date(2020, 3, 15)


def _rows(schema, given):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in given]


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _d(v):
    return None if v is None else Decimal(v)


INVENTORY = [
    # pk, cpk, store, code, sub_dept, fml_fk, fml_cfk, last sold, cost, retail, supplier
    (1, 1, 12, "062000000015", "20", 1, 1, "2020-03-01 10:00:00", 3, 5, "Acme"),
    (1, 1, 9, "062000000015", "20", 1, 1, "2019-01-01 09:00:00", 3, 6, "Acme"),
    (1, 1, 6, "062000000015", "20", 1, 1, None, 3, 4, "Acme"),
    (1, 2, 12, "4011", "100", 1, 2, "2019-03-15 23:59:59", 1, 2, "Farm"),
    (2, 1, 12, "PLU-A", "20", None, None, "2019-03-16 00:00:00", 2, 0, "Farm"),
    (3, 1, 12, "777", "30", None, None, "2018-01-01 12:00:00", 1, 2, "Acme"),
    (3, 1, 3, "777", "30", None, None, "2020-02-02 12:00:00", 7, 8, "Other"),
    (4, 1, 12, "777", "30", None, None, "2019-12-31 12:00:00", 9, 10, "Acme"),
    (5, 1, 12, "0777", "10", None, None, None, 5, 4, "Zed"),
    (6, 1, 12, None, None, None, None, "2020-01-01 08:00:00", 1, 4, "Acme"),
    (7, 1, 12, "", None, None, None, "2020-01-01 20:00:00", 2, 4, "Acme"),
    (8, 1, 9, "888", "40", None, None, "2020-01-05 12:00:00", 2, 8, "Zed"),
    (8, 1, 9, "888", "40", None, None, "2020-01-05 12:00:00", 4, 8, "Acme"),
]

TAX_LINKS = [(1, 1, 12, 2), (1, 1, 9, 2), (1, 1, 9, 7), (1, 1, 6, 5), (1, 2, 9, 7), (2, 1, 12, 5), (3, 1, 9, 2), (8, 1, 9, 2), (8, 1, 9, 5), (8, 1, 9, None)]

SHEET = [
    # line_no, upc, new case cost, new unit retail
    (1, "62000000015", "3.5", None),
    (2, "4011", "1.5", "3"),
    (3, "777", None, None),
    (4, "plu-a", "1", "2"),
    (5, "999", "1", "2"),
    (6, None, None, None),
    (7, "888", "1", None),
]


@pytest.fixture(scope="module")
def catalog(spark):
    inv = spark.createDataFrame(
        _rows(
            INVENTORY_MASTER,
            [
                dict(inv_pk=pk, inv_cpk=cpk, inv_sto_fk=sto, inv_scancode=code, pi1_description=sub,
                     inv_fml_fk=ff, inv_fml_cfk=fc, sil_lastsold=_ts(sold), inv_lastcost=_d(cost),
                     sib_baseprice=_d(retail), ven_companyname=sup)
                for pk, cpk, sto, code, sub, ff, fc, sold, cost, retail, sup in INVENTORY
            ],
        ),
        INVENTORY_MASTER,
    )
    links = spark.createDataFrame(
        [(i, pk, cpk, sto, code) for i, (pk, cpk, sto, code) in enumerate(TAX_LINKS)], ITEM_TAX_LINKS
    )
    fam = spark.createDataFrame([(1, 1, "Teas")], FAMILY_LINES)
    sheet = spark.createDataFrame(
        _rows(
            PRICE_SHEET_LINES,
            [
                dict(line_id=n, sheet_id=1, line_no=n, received_at=dt.datetime(2020, 3, 1), upc=upc,
                     new_case_cost=_d(cost), new_unit_retail=_d(retail))
                for n, upc, cost, retail in SHEET
            ],
        ),
        PRICE_SHEET_LINES,
    )
    return inv, links, fam, sheet


# scan_code -> (upc, sub_dept, family_line, last_sold, zero_mover, ab_margin, ab_tax, vic_margin, vic_tax, ptc_margin, ptc_tax)
EXPECTED_REPORT = {
    "": ("", "", "", dt.date(2020, 1, 1), "No", 0.75, "", None, "", None, ""),
    "0777": ("777", "10", "", None, "Yes", -0.25, "", None, "", None, ""),
    "4011": ("4011", "100", "", dt.date(2019, 3, 15), "Yes", 0.5, "", None, "PST", None, ""),
    "062000000015": ("62000000015", "20", "Teas", dt.date(2020, 3, 1), "No", 0.4, "GST", 0.5, "GST+PST", 0.25, "HST"),
    "PLU-A": ("PLU-A", "20", "", dt.date(2019, 3, 16), "No", None, "5", None, "", None, ""),
    "777": ("777", "30", "", dt.date(2020, 2, 2), "No", 0.5, "", None, "GST", None, ""),
    "888": ("888", "40", "", dt.date(2020, 1, 5), "No", None, "", 0.5, "GST+5", None, ""),
}

REPORT_COLS = ["upc", "sub_dept", "family_line", "last_sold", "zero_mover", "ab_margin", "ab_tax", "vic_margin", "vic_tax", "ptc_margin", "ptc_tax"]


def _approx(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_item_report_edge_rows(catalog):
    inv, links, fam, _ = catalog
    report = item_report(inv, links, fam, AS_OF)
    got = {r.scan_code: _approx(tuple(r[c] for c in REPORT_COLS)) for r in report.collect()}
    assert got == {k: _approx(v) for k, v in EXPECTED_REPORT.items()}


def test_report_order_is_sub_dept_text_then_scan_code(catalog):
    inv, links, fam, _ = catalog
    ordered = [r.scan_code for r in report_order(item_report(inv, links, fam, AS_OF)).collect()]
    assert ordered == ["", "0777", "4011", "062000000015", "PLU-A", "777", "888"]


# line_no -> (matched, curr_case_cost, curr_unit_retail, new_unit_retail, curr_gm, new_gm)
EXPECTED_AUDIT = {
    1: (True, 3, 5, 5, 0.4, 0.3),
    2: (True, 1, 2, 3, 0.5, 0.5),
    3: (True, 5, 4, 4, -0.25, None),
    4: (True, 2, 0, 2, None, 0.5),
    5: (False, None, None, 2, None, 0.5),
    6: (False, None, None, None, None, None),
    7: (True, None, None, None, None, None),
}


def test_price_audit_edge_lines(catalog):
    inv, links, fam, sheet = catalog
    audit = price_audit(item_report(inv, links, fam, AS_OF), sheet)
    cols = ["matched", "curr_case_cost", "curr_unit_retail", "new_unit_retail", "curr_gm", "new_gm"]

    def norm(v):
        return float(v) if isinstance(v, Decimal) else v

    got = {r.line_no: _approx(tuple(norm(r[c]) for c in cols)) for r in audit.collect()}
    assert got == {k: _approx(tuple(None if v is None else (float(v) if not isinstance(v, bool) else v) for v in t)) for k, t in EXPECTED_AUDIT.items()}


def test_blank_cost_zero_restores_full_margin(catalog):
    inv, links, fam, sheet = catalog
    audit = price_audit(item_report(inv, links, fam, AS_OF), sheet, blank_cost="zero")
    line3 = audit.where("line_no = 3").first()
    assert line3.new_gm == pytest.approx(1.0)


def test_one_row_per_scan_code_after_shuffling(catalog, spark):
    inv, links, fam, _ = catalog
    shuffled = inv.repartition(5).unionByName(inv.limit(0))
    a = {tuple(r) for r in item_report(inv, links, fam, AS_OF).collect()}
    b = {tuple(r) for r in item_report(shuffled, links.repartition(3), fam, AS_OF).collect()}
    assert a == b
    assert len(a) == len(EXPECTED_REPORT)


def test_store_extract_combines_offers_and_tax_codes(catalog):
    inv, links, fam, _ = catalog
    rows = store_extract(inv.unionByName(inv), links, fam).where("scan_code = '888'").collect()
    # One item, carried in Victoria only, with two offers there; nothing in the other stores.
    assert {(r.vic_cost, r.vic_supplier) for r in rows} == {(2, "Zed"), (4, "Acme")}
    assert {(r.ab_cost, r.ptc_cost, r.ab_supplier) for r in rows} == {(None, None, None)}
    assert len(rows) == len(set(rows))
