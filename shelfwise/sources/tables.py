"""Writing and reading the tables jobs leave behind."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import shared_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` through Spark's commit protocol."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace a job's own table with ``df`` and return the table as written."""
    write_table(df, path, mode="overwrite")
    return read_table(spark, path)


def stage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write an intermediate result to a new folder of the shared folder and read it back.

    The plan behind ``df`` then runs once, however often the result is used;
    a lost executor costs no recomputation of it; and Spark plans what follows
    from the table's real size.
    """
    path = f"{shared_folder(df.sparkSession)}/stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _files(spark: SparkSession, path: str):
    """Hadoop's paths and the file system that holds ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of a table's versions, and whether each is complete."""
    hadoop, fs = _files(spark, path)
    folder = hadoop.Path(path)
    if not fs.exists(folder):
        return {}
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("version=")]
    return {int(p.getName().removeprefix("version=")): fs.exists(hadoop.Path(p, "_SUCCESS")) for p in found}


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of {path}")
    return f"{path}/version={max(complete)}"


def latest_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, None before the first."""
    try:
        return spark.read.parquet(current_version(spark, path))
    except FileNotFoundError:
        return None


def publish_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return the version's folder.

    A version counts from the moment its ``_SUCCESS`` file exists, which Spark
    writes last.  Until then readers get the previous version whole, also after a
    run that stopped part way, and on object stores, where renames aren't atomic.
    Earlier versions stay until the table's owner removes them.
    """
    folder = f"{path}/version={max(_versions(df.sparkSession, path), default=0) + 1}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return folder


#: Folders inside a partitioned table that readers skip: partitions being written, and those that were replaced.
INCOMING, REPLACED = "_incoming", "_replaced"


def _move(spark: SparkSession, source: str, target: str) -> None:
    hadoop, fs = _files(spark, source)
    fs.mkdirs(hadoop.Path(target).getParent())
    if fs.exists(hadoop.Path(target)) or not fs.rename(hadoop.Path(source), hadoop.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def replace_partition(df: DataFrame, table: str, partition: str) -> None:
    """Make ``df`` the rows of one partition, such as ``year=2025/month=11``, of the table at ``table``.

    The rows are first written in full where readers don't look.  Then the partition's old folder
    is moved out of sight and the new one into its place, so a run that stops while it writes
    changes nothing.  ``finish_replacing`` completes one that stops between the two moves.  Replaced folders are
    kept under ``_replaced`` until the table's owner removes them.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    finish_replacing(spark, table, depth=partition.count("/") + 1)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{table}/{INCOMING}/{run}/{partition}")
    hadoop, fs = _files(spark, table)
    if fs.exists(hadoop.Path(f"{table}/{partition}")):
        _move(spark, f"{table}/{partition}", f"{table}/{REPLACED}/{run}/{partition}")
    _move(spark, f"{table}/{INCOMING}/{run}/{partition}", f"{table}/{partition}")


def finish_replacing(spark: SparkSession, table: str, depth: int) -> None:
    """Put in place what a stopped run had written in full and made room for; ``depth`` is the number of partition columns."""
    hadoop, fs = _files(spark, table)
    for found in fs.globStatus(hadoop.Path(f"{table}/{INCOMING}/*" + "/*" * depth)) or []:
        run, partition = str(found.getPath()).split(f"/{INCOMING}/", 1)[1].split("/", 1)
        if fs.exists(hadoop.Path(f"{table}/{REPLACED}/{run}/{partition}")) and not fs.exists(hadoop.Path(f"{table}/{partition}")):
            _move(spark, f"{table}/{INCOMING}/{run}/{partition}", f"{table}/{partition}")
