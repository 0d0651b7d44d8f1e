"""Store configuration and run parameters.

Stores are data, not code: a report block is produced for every ``Store`` in
the list handed to a job, so adding a store adds a column block and no join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Tax code that reads GST in every store.
GST_CODE = 2

# Default run date of the report jobs; callers pass their own as_of.
DEFAULT_AS_OF = dt.date(2025, 11, 1)


@dataclass(frozen=True)
class Store:
    """One store of the report: its key, column prefix, display label and tax labels."""

    prefix: str
    key: int
    label: str
    tax_labels: dict[int, str] = field(default_factory=dict, hash=False, compare=False)

    def labels(self) -> dict[int, str]:
        """Tax code -> label for this store; GST applies everywhere."""
        out = {GST_CODE: "GST"}
        out.update(self.tax_labels)
        return out


# The three stores of the monthly report, in report order, with their
# store-specific tax labels (7 is PST in Victoria, 5 is HST in Port Credit).
ALBERTA = Store("ab", 12, "Alberta")
VICTORIA = Store("vic", 9, "Victoria", {7: "PST"})
PORT_CREDIT = Store("ptc", 6, "Port Credit", {5: "HST"})
REPORTED_STORES: tuple[Store, ...] = (ALBERTA, VICTORIA, PORT_CREDIT)

# Store-specific tax labels by column prefix, used when the store list is read
# from the stores table.
TAX_LABELS_BY_PREFIX = {"vic": {7: "PST"}, "ptc": {5: "HST"}}


def stores_from_table(stores: DataFrame) -> tuple[Store, ...]:
    """Read the store list (a handful of rows) into ``Store`` objects.

    Every store is a block of report columns, so the list is brought to the driver.
    """
    rows = stores.select("sto_pk", "sto_prefix", "sto_name").collect()
    known = {s.key: i for i, s in enumerate(REPORTED_STORES)}
    # Reported stores first in report order, then the others by key.
    rows = sorted(rows, key=lambda r: (known.get(r.sto_pk, len(known)), r.sto_pk))
    return tuple(
        Store(r.sto_prefix, int(r.sto_pk), r.sto_name, dict(TAX_LABELS_BY_PREFIX.get(r.sto_prefix, {})))
        for r in rows
    )


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date or an ISO date string; ``None`` gives the default run date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
