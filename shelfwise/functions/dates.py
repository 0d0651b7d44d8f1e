"""Run dates, sale dates and the zero-mover flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cutoff_date(as_of: dt.date, months: int = 12) -> Column:
    """The same day ``months`` earlier; a day the month lacks (29 Feb) becomes its last day."""
    return F.add_months(F.lit(as_of), -months)


def sale_date(ts: Column | str) -> Column:
    """Date of a last-sale timestamp; the time of day does not count."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def zero_mover(last_sold: Column | str, cutoff: Column) -> Column:
    """'No' when the last sale falls after the cutoff, else 'Yes' (never sold included)."""
    d = F.col(last_sold) if isinstance(last_sold, str) else last_sold
    return F.when(d > cutoff, F.lit("No")).otherwise(F.lit("Yes"))


def period_label(as_of: dt.date, pattern: str = "yyyy MMMM") -> Column:
    """Period label with the English month name, e.g. '2025 November'."""
    return F.date_format(F.lit(as_of), pattern)
