"""The shared work folder: where jobs put the tables, checkpoints and audit
logs they create.

It is the folder that the cluster names in `spark.checkpoint.dir` (or the
SparkContext's checkpoint directory). Where neither is set, a local session
uses a `_work` folder under its warehouse directory; a cluster fails, because
its machines would each write to their own disk. Every run takes a fresh, uniquely named sub-folder, so
concurrent runs never share output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder path of the shared folder for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
