"""Margins and money display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def margin(cost: Column | str, retail: Column | str) -> Column:
    """Gross margin (retail - cost) / retail as a double.

    The difference is taken exactly in decimals; the ratio is a double.  A
    missing operand or a zero retail gives NULL; negative margins stay.
    """
    c, r = _col(cost), _col(retail)
    return F.try_divide((r - c).cast("double"), F.when(r != 0, r.cast("double")))


def proposed_retail(new: Column | str, current: Column | str) -> Column:
    """A proposed retail left blank keeps the current retail."""
    return F.coalesce(_col(new), _col(current))


def format_percent(x: Column | str) -> Column:
    """A ratio shown as a percentage with two decimals ('40.00%'), halves rounded away from zero."""
    v = (F.round(_col(x), 4).cast("decimal(30,4)") * 100).cast("decimal(38,2)")
    return F.concat(v.cast("string"), F.lit("%"))
