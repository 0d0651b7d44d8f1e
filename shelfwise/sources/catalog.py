"""Typed reads of the catalog sources.

Each source is a Parquet table (a file or a folder of files) named after the
source under one folder.  It is read with its declared schema, so a source
whose columns drift fails loudly instead of being silently re-typed, and
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import SOURCES


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """A source for a stream to read, whether it is one file or a folder that receives files.

    Streams take a plain path for a folder; the pattern, which only the source itself fits, allows both.
    """
    return source_path(source_dir, name).removesuffix("t") + "[t]"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one catalog source with its declared schema."""
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}; known: {sorted(SOURCES)}")
    return spark.read.schema(SOURCES[name]).parquet(source_path(source_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source straight from the back-office database in parallel.

    The table is split into ``num_partitions`` range reads on
    ``partition_column`` so executors fetch it concurrently; the result is
    cast to the declared schema of ``name``.
    """
    schema = SOURCES[name]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select([df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Catalog:
    """The catalog sources as typed DataFrames (lazy; nothing is read yet)."""

    inventory: DataFrame
    tax_links: DataFrame
    family_lines: DataFrame
    price_sheet: DataFrame
    stores: DataFrame


def load_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    return Catalog(
        inventory=read_source(spark, source_dir, "inventory_master"),
        tax_links=read_source(spark, source_dir, "item_tax_links"),
        family_lines=read_source(spark, source_dir, "family_lines"),
        price_sheet=read_source(spark, source_dir, "price_sheet_lines"),
        stores=read_source(spark, source_dir, "stores"),
    )
