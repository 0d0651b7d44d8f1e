"""A changelog fed by ``foreachBatch`` and the table of current rows that it is merged into."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.choose import last_per_key
from shelfwise.sources.tables import latest_table, publish_version

BATCH = "batch_id"


def changelog_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows under ``path``.

    Batch ``n`` goes to ``path/batch_id=n`` in overwrite mode: when Spark
    replays a batch after a failure, the replay replaces the partial output
    instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def merge_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Bring the table ``root/current``, one row per key, up to date with ``root/changelog`` and return it.

    Only batches that the table hasn't seen are read, so a run costs the table and
    its new rows, not the whole history.  Call it between runs of the stream.
    """
    table = latest_table(spark, f"{root}/current")
    rows = spark.read.parquet(f"{root}/changelog")
    if table is not None:
        seen = table.agg(F.max(BATCH)).first()[0]
        rows = rows.where(F.col(BATCH) > (-1 if seen is None else seen))
        if rows.isEmpty():
            return table.drop(BATCH)
        rows = table.unionByName(rows)
    merged = last_per_key(rows, keys, [F.col(BATCH)])
    return spark.read.parquet(publish_version(merged, f"{root}/current")).drop(BATCH)


def run_to_completion(query_builder, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source yields, then stop."""
    query = (
        query_builder.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
