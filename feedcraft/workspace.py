"""Shared working folders for jobs that store intermediate tables.

Jobs that must write and read back (stored sessions, sink round trips, stream
checkpoints) put their files under the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``.  Each call gets a fresh sub-folder, so
concurrent runs never share files.  A local session without the setting gets
a private folder, created once per session; a cluster session without it is
an error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, setting a private one only for local runs."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="feedcraft-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run of ``purpose``."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/feedcraft/{purpose}/{uuid.uuid4().hex}"
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it as read back, so that whatever builds on it does not repeat its work."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
