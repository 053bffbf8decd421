"""Shared storage locations for jobs that write.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  When the setting is missing on a local
session a private folder is made and registered, as tests need; on a cluster
a missing setting is an error, because a machine-local folder would not be
seen by the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on the cluster's shared file system")
        root = tempfile.mkdtemp(prefix="rosterflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one run's output."""
    return f"{shared_root(spark)}/rosterflow/{name}-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession) -> str:
    """Where stored tables live: a folder of the catalog's warehouse, which outlasts checkpoints."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/rosterflow"


def fresh_name(prefix: str) -> str:
    """A new table name, so repeated runs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (checked through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
