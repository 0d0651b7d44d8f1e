"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

SOURCE_TABLES = ("inventory_master", "item_tax_links", "family_lines", "price_sheet_lines", "stores")


def norm(v: object) -> object:
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone='UTC'")
        for t in SOURCE_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    finally:
        con.close()


def diff(spark: Counter, oracle: Counter, limit: int = 5) -> str:
    only_s = list((spark - oracle).elements())[:limit]
    only_o = list((oracle - spark).elements())[:limit]
    return (
        f"spark rows {sum(spark.values())}, oracle rows {sum(oracle.values())}\n"
        f"only in spark: {only_s}\nonly in oracle: {only_o}"
    )


def shuffled_bytes(df) -> int:
    """Run ``df`` and return the bytes that its plan wrote to shuffles, those of reused exchanges once."""
    def total(node) -> int:
        name = node.getClass().getSimpleName()
        if name.startswith("Reused"):
            return 0
        if name == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return total(node.plan())
        written = node.metrics().get("shuffleBytesWritten") if name == "ShuffleExchangeExec" else None
        children = node.children()
        return (written.get().value() if written else 0) + sum(total(children.apply(i)) for i in range(children.size()))

    execution = df._jdf.queryExecution()
    execution.executedPlan().execute().count()
    return total(execution.executedPlan())
