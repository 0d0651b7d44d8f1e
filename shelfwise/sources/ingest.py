"""Typed ingest: enforce a declared schema and quarantine the rows that break it.

A source is read as stored (Parquet carries its own column types; text
sources arrive as strings), then every declared column is cast with
``try_cast``.  A row is rejected when a non-nullable column is NULL or a
non-NULL value does not fit its declared type; the first failing column is
the reason.  Everything else passes unchanged, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASON = "reject_reason"


def _typed(df: DataFrame, field: T.StructField) -> Column:
    """A column in its declared type; NULL where the type can't hold the value, such as 2.7 in an integer."""
    raw, stored = F.col(field.name), df.schema[field.name].dataType
    if stored == field.dataType:
        return raw
    value = raw.try_cast(field.dataType)
    return value if isinstance(stored, T.StringType) else F.when(value.try_cast(stored) == raw, value)


def _reason(df: DataFrame, schema: T.StructType) -> Column:
    """The first declared column a row breaks, as 'missing:c', 'null:c' or 'type:c'; NULL if none."""
    present = set(df.columns)
    pieces = []
    for f in schema.fields:
        if f.name not in present:
            pieces.append(F.lit(f"missing:{f.name}"))
            continue
        raw = F.col(f.name)
        fits = _typed(df, f)
        piece = F.when(raw.isNotNull() & fits.isNull(), F.lit(f"type:{f.name}"))
        if not f.nullable:
            piece = piece.when(raw.isNull(), F.lit(f"null:{f.name}"))
        pieces.append(piece)
    return F.coalesce(*pieces) if pieces else F.lit(None).cast("string")


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Annotate ``df`` with the declared columns (typed) and a ``reject_reason`` (NULL when accepted)."""
    present = set(df.columns)
    typed = []
    for f in schema.fields:
        if f.name in present:
            typed.append(_typed(df, f).alias(f.name))
        else:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*typed, _reason(df, schema).alias(REASON))


def accepted(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col(REASON).isNull()).drop(REASON)


def rejected(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col(REASON).isNotNull())
