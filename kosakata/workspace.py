"""Where jobs put their side outputs and lineage cuts.

Side outputs (archives, snapshots, graph tables, reports) go under one root
folder that every executor can reach. By default that is the session's
checkpoint folder (``spark.checkpoint.dir``); callers may pass their own root.
Each run gets a fresh sub-folder, so a run never touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured, one is set under the SQL warehouse folder, which a
    cluster keeps on shared storage.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/kosakata-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, empty folder for one run of the job ``name``."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/kosakata/{name}-{uuid.uuid4().hex[:12]}"
