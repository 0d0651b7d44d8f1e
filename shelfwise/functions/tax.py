"""Tax labels and tax status text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tax_label(code: Column, labels: dict[int, str]) -> Column:
    """A store's label for a tax code; unlabelled codes print as integers."""
    expr = None
    for k, label in sorted(labels.items()):
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    text = code.cast("string")
    return text if expr is None else expr.otherwise(text)


def tax_status(codes: Column, labels: dict[int, str]) -> Column:
    """Distinct non-NULL codes, ascending, labelled and joined by '+' ('GST+PST').

    ``codes`` is an array of integer codes; NULL or empty gives ''.
    """
    distinct = F.array_sort(F.array_distinct(F.filter(F.coalesce(codes, F.array().cast("array<int>")), lambda c: c.isNotNull())))
    return F.array_join(F.transform(distinct, lambda c: tax_label(c, labels)), "+")
