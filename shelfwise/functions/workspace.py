"""Shared folders for checkpoints, stage tables and reports.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
every job reads it from there. Only a local-mode session without one gets a
fresh private folder, so that tests and single-machine runs work unchanged.
Outputs go into a new sub-folder per run, so a run never overwrites or
removes what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.shelfwise.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for stage tables and reports: ``spark.shelfwise.output.dir`` if
    set, else a sub-folder of the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/outputs"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used inside iterative loops and wherever a result is read more than once
    and must stay identical; the files survive the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
