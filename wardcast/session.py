"""Session settings and the shared work folder.

Jobs write their tables and checkpoints under the folder the cluster names in
`spark.checkpoint.dir`. On a cluster that folder must be shared storage; a local
session without one gets a fresh temporary folder so tests and notebooks still run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session should carry for these jobs; the caller owns the session, so
# `configure` only fills in what is unset.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a local temporary folder only in local mode."""
    folder, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not context.getCheckpointDir():
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # Spark makes a folder of its own inside the given one.
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="wardcast-"))
    return (folder or context.getCheckpointDir()).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), "wardcast", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared folder and read it back.

    Later plans start from its files: they stay small, and a lost executor costs a reread.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a `file:` scheme so plain Python file calls can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def ensure_folder(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
