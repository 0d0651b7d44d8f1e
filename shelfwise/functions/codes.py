"""Scan codes and UPCs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """Missing text shown as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def is_numeric_code(c: Column | str) -> Column:
    """True when the code is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(ALL_DIGITS), F.lit(False))


def upc_key(c: Column | str) -> Column:
    """Canonical UPC: all-digit codes lose leading zeros (one digit is kept).

    Codes are kept as text at full length, so long codes never lose digits;
    anything that is not all digits (signs, dots, spaces, letters) is
    returned unchanged.
    """
    code = _col(c)
    return F.when(is_numeric_code(code), F.regexp_replace(code, r"^0+(?=[0-9])", "")).otherwise(code)


def lookup_key(c: Column | str) -> Column:
    """Key on which sheet lines find report rows: canonical UPC, upper case.

    Blank keys are NULL so that they never match anything.
    """
    key = F.upper(upc_key(c))
    return F.when(key != "", key)


def scan_code_shape(c: Column | str) -> Column:
    """Shape class of a raw scan code: blank, plu, upc12, ean13, digits or text."""
    code = _col(c)
    n = F.length(code)
    return (
        F.when(code.isNull() | (code == ""), "blank")
        .when(~code.rlike(ALL_DIGITS), "text")
        .when(n.isin(4, 5), "plu")
        .when(n == 12, "upc12")
        .when(n == 13, "ean13")
        .otherwise("digits")
    )


def format_upc(c: Column | str) -> Column:
    """Display a numeric UPC zero-padded in groups 1-5-5-1 ('0 62000 00001 5').

    Text codes are shown unchanged.  Codes longer than 12 digits keep every
    digit in the first group.
    """
    code = _col(c)
    padded = F.lpad(code, F.greatest(F.length(code), F.lit(12)), "0")
    grouped = F.regexp_replace(padded, r"^([0-9]+)([0-9]{5})([0-9]{5})([0-9])$", "$1 $2 $3 $4")
    return F.when(is_numeric_code(code), grouped).otherwise(code)
