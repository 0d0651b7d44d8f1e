"""Column functions: built-in Spark expressions only, so they run inside whole-stage codegen."""

from shelfwise.functions.codes import (
    blank,
    format_upc,
    is_numeric_code,
    lookup_key,
    scan_code_shape,
    upc_key,
)
from shelfwise.functions.dates import cutoff_date, period_label, sale_date, zero_mover
from shelfwise.functions.money import format_percent, margin, proposed_retail
from shelfwise.functions.tax import tax_label, tax_status

__all__ = [
    "blank",
    "cutoff_date",
    "format_percent",
    "format_upc",
    "is_numeric_code",
    "lookup_key",
    "margin",
    "period_label",
    "proposed_retail",
    "sale_date",
    "scan_code_shape",
    "tax_label",
    "tax_status",
    "upc_key",
    "zero_mover",
]
