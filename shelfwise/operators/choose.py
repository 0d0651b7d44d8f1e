"""Deterministic row choice per key.

Both helpers are aggregations of a struct, so Spark aggregates partially on
the map side before the shuffle: a key holding a third of the rows still
reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_first(c: Column | str) -> list[Column]:
    """Ordering fields that put the latest date first and NULL dates last."""
    d = F.col(c) if isinstance(c, str) else c
    return [d.isNull(), -F.unix_date(d)]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the payload of the row with the smallest ``order`` tuple.

    ``order`` compares field by field, ascending, NULLs first; put a unique
    tie-break at its end so the choice never depends on partitioning.
    Columns of the payload that count for the order are named there, so that they are shuffled once.
    ``count_as`` adds the number of rows per key.
    """
    chosen = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(p) for p in payload if p not in [o for o in order if isinstance(o, str)]],
    )
    aggs = [F.min(chosen).alias("_chosen")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_chosen.{p}").alias(p) for p in payload if p not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return df.groupBy(*keys).agg(*aggs).select(*cols)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the whole row with the largest ``order`` tuple."""
    others = [c for c in df.columns if c not in keys]
    chosen = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max(chosen).alias("_chosen"))
        .select(*[F.col(f"_chosen.{c}").alias(c) if c not in keys else F.col(c) for c in df.columns])
    )
