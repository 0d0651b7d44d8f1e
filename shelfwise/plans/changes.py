"""Changes to the inventory: applying them, and the dated history of offers that they leave.

A change concerns an item in a store.  The order in which changes arrive never
matters: they carry the moment they were made and a number that settles ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.choose import last_per_key
from shelfwise.operators.offers import ITEM_KEY, OFFER_NAMES, offer_struct, offers_long

STOCK_KEY = [*ITEM_KEY, "inv_sto_fk"]
#: What every change but a removal fulfils.
LEAVES_ROW = "NOT (chg_op <=> 'D')"

#: When the history opens with the offers of the inventory.
OPENED_AT = dt.datetime(2025, 11, 1)


def _moment(at: dt.datetime) -> Column:
    """A wall-clock time as a literal that no time zone shifts."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def apply_changes(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """The inventory after each item's last change in each store: its rows replaced by one, added or removed.

    Rows without changes stay as they are, repeats included.  They are matched by item, so that
    those of an item stay together and what is next computed for each item or code shuffles fewer rows.
    """
    last = last_per_key(changes, STOCK_KEY, [F.col("chg_at"), F.col("chg_pk")])
    changed = last.groupBy(*ITEM_KEY).agg(F.collect_set("inv_sto_fk").alias("_changed"))
    unchanged = inventory.join(changed, ITEM_KEY, "left").where(~F.coalesce(F.array_contains("_changed", F.col("inv_sto_fk")), F.lit(False))).select(*inventory.columns)
    return unchanged.unionByName(last.where(LEAVES_ROW).select(*inventory.columns))


def opening_offers(inventory: DataFrame, opened_at: dt.datetime = OPENED_AT) -> DataFrame:
    """(item, store, at, chg_pk, offer): the chosen offer of every item in every store when the history opens."""
    return offers_long(inventory).select(
        *STOCK_KEY, _moment(opened_at).alias("at"), F.lit(None).cast("bigint").alias("chg_pk"), F.struct(*OFFER_NAMES).alias("offer")
    )


def add_changes(events: DataFrame, changes: DataFrame, opened_at: dt.datetime = OPENED_AT) -> DataFrame:
    """``events`` and the changes made after the opening, one for each item, store and moment.

    A NULL offer means that the item was removed.  Adding changes again, or older ones later, gives the same events.
    """
    new = changes.where(F.col("chg_at") > _moment(opened_at)).select(
        *STOCK_KEY, F.col("chg_at").alias("at"), "chg_pk", F.when(F.expr(LEAVES_ROW), offer_struct()).alias("offer")
    )
    return last_per_key(events.unionByName(new), [*STOCK_KEY, "at"], [F.col("chg_pk")])


def offer_versions(events: DataFrame) -> DataFrame:
    """One row for each stretch of time in which an item had the same offer in a store; ``valid_to`` is NULL while it lasts."""
    in_time = Window.partitionBy(*STOCK_KEY).orderBy("at")
    turns = events.withColumn("before", F.lag("offer").over(in_time)).where(~F.col("offer").eqNullSafe(F.col("before")))
    return (
        turns.withColumn("valid_to", F.lead("at").over(in_time))
        .where(F.col("offer").isNotNull())
        .select(*STOCK_KEY, F.col("at").alias("valid_from"), "valid_to", "offer.*")
    )
