"""Changes to the inventory and the history of offers, on made-up items worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans.changes import add_changes, apply_changes, offer_versions, opening_offers
from shelfwise.schemas import INVENTORY_CHANGES, INVENTORY_MASTER
from tests.compare import spark_rows


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def _item(pk, supplier, cost, **more):
    return dict(inv_pk=pk, inv_cpk=1, inv_sto_fk=12, ven_companyname=supplier, inv_lastcost=Decimal(cost), **more)


def _change(number, day, op, item):
    return dict(item, chg_pk=number, chg_at=dt.datetime(2025, 11, day), chg_op=op)


@pytest.fixture(scope="module")
def inventory(spark):
    # Item 1 has a second offer, item 2 a repeated row.
    return _rows(spark, INVENTORY_MASTER, [_item(1, "A", 1), _item(1, "B", 2), _item(2, "A", 5), _item(2, "A", 5), _item(3, "C", 7)])


@pytest.fixture(scope="module")
def changes(spark):
    return _rows(spark, INVENTORY_CHANGES, [
        _change(1, 5, "U", _item(1, "A", 1)),  # the offer it has already
        _change(3, 9, "U", _item(1, "A", 3)),
        _change(2, 9, "D", _item(1, "A", 3)),  # the same moment, a smaller number
        _change(4, 6, "D", _item(3, "C", 7)),
        _change(5, 8, "I", _item(3, "C", 7)),
        _change(6, 7, "I", _item(4, "N", 9)),
        _change(7, 8, "D", _item(4, "N", 9)),
        _change(8, 8, "D", _item(5, "X", 9)),  # was never there
    ])


def test_last_change_replaces_adds_or_removes(inventory, changes):
    once = apply_changes(inventory, changes)
    assert once.columns == inventory.columns
    assert sorted((r.inv_pk, r.ven_companyname, int(r.inv_lastcost)) for r in once.collect()) == [(1, "A", 3), (2, "A", 5), (2, "A", 5), (3, "C", 7)]
    assert spark_rows(apply_changes(once, changes)) == spark_rows(once)


def test_offer_history(inventory, changes):
    opened = opening_offers(inventory)
    history = offer_versions(add_changes(opened, changes))
    got = sorted((r.inv_pk, r.valid_from.day, r.valid_to and r.valid_to.day, r.supplier, int(r.cost)) for r in history.collect())
    assert got == [(1, 1, 9, "A", 1), (1, 9, None, "A", 3), (2, 1, None, "A", 5), (3, 1, 6, "C", 7), (3, 8, None, "C", 7), (4, 7, 8, "N", 9)]
    # In two batches, the later changes first, and some of them twice.
    late = add_changes(opened, changes.where("chg_pk > 2"))
    assert spark_rows(offer_versions(add_changes(late, changes.where("chg_pk < 5")))) == spark_rows(history)
