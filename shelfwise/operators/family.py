"""Family-line names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.offers import ITEM_KEY

FAMILY_KEY = ["inv_fml_fk", "inv_fml_cfk"]


def family_names(family_lines: DataFrame) -> DataFrame:
    """One row per family key with its smallest non-NULL name (NULL if all are NULL).

    Columns are named after the inventory's family key so the join needs no
    renaming.  Names compare as stored: case and leading spaces count.
    """
    return family_lines.groupBy(
        F.col("fml_pk").alias("inv_fml_fk"), F.col("fml_cpk").alias("inv_fml_cfk")
    ).agg(F.min("fml_name").alias("family_line"))


def with_family(items: DataFrame, families: DataFrame) -> DataFrame:
    """``items`` with the columns that ``families`` holds for their family key, NULL where it has none.

    More than half of a catalog can lack a complete family key.  Such rows match
    nothing, so they are dealt out by item key instead of all meeting in the one
    task of the NULL key; the NULL in the key's second half keeps them unmatched.
    """
    fk, cfk = (F.col(c) for c in FAMILY_KEY)
    complete = fk.isNotNull() & cfk.isNotNull()
    dealt = items.withColumns({"_fk": F.when(complete, fk).otherwise(F.xxhash64(*ITEM_KEY)), "_cfk": F.when(complete, cfk)})
    named = families.withColumnsRenamed(dict(zip(FAMILY_KEY, ["_fk", "_cfk"], strict=True)))
    return dealt.join(named, ["_fk", "_cfk"], "left").drop("_fk", "_cfk")
