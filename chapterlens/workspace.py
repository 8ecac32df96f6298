"""Where jobs write their tables when the caller gives no output folder.

Output goes under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so every executor (and a restarted job) sees
the same files.  A fresh sub-folder is taken per run unless a caller passes a
fixed one to make reruns resume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when it is not configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/chapterlens/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str = "stage"):
    """Write a DataFrame as Parquet under a new shared run folder and read it back.

    Several branches of one job then read the stored rows instead of
    recomputing them, and losing the executors that computed them does not
    force a recomputation from the raw input.  One write job computes the
    rows once (a checkpoint of an unpersisted plan would compute them twice).
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
