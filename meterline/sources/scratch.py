"""Locate the shared working folder of the cluster.

Jobs that write intermediate tables or stream checkpoints put them under
the folder the session names in ``spark.checkpoint.dir``: a path every
executor can reach, unlike a machine-local temporary folder. Only a
local-mode session without the setting gets a fresh local folder, since
its driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Raises on a cluster session that names none; a local session gets a
    new temporary folder, set as its checkpoint folder.  The setting is
    read-only once the session runs, so the folder is recorded with
    ``SparkContext.setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="meterline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
