"""Where jobs keep the tables they write.

Jobs write intermediate and final tables under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a job never
overwrites a table it is reading and reruns never clash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/snaptrail/{job}-{uuid.uuid4().hex[:12]}"
