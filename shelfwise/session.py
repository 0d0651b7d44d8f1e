"""Where jobs keep their tables: a shared folder named by the session.

Jobs that must leave a table behind (the report, the audit, snapshots,
streaming state) write under ``shelfwise.output.dir`` when it is set, else
under the cluster's shared ``spark.checkpoint.dir``.  Neither is ever a
machine-local temporary folder chosen by the library.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "shelfwise.output.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a single-machine session (``local`` master) with no folder set gets
    a fresh scratch folder of its own; on a cluster the folder must be named.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or shelfwise.output.dir) on the session"
        )
    return folder.rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    return root.rstrip("/") if root else f"{shared_folder(spark)}/shelfwise"


def job_location(spark: SparkSession, job: str, **inputs: object) -> str:
    """A stable folder for one job over one set of inputs and parameters.

    Runs over the same inputs reuse (and replace) the same folder; runs over
    other inputs never touch it.
    """
    tag = hashlib.sha1(json.dumps(inputs, sort_keys=True, default=str).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(spark)}/rdd-checkpoints")
