"""Where jobs keep intermediate and output data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class NoSharedFolderError(RuntimeError):
    """The session runs on a cluster but names no folder that all machines share."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a fresh local folder, set as its checkpoint
    folder. A session on a cluster must name one: ``NoSharedFolderError`` says so.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not configured:
        if context.master != "local" and not context.master.startswith("local["):
            raise NoSharedFolderError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="fareweek-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared folder: ``<shared>/fareweek/<name>-<id>``."""
    base = shared_dir(spark)
    return os.path.join(base, "fareweek", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    Later steps start from the table, so a lost executor costs only the step it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
