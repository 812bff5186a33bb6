"""Where jobs keep the files they write.

Jobs that materialize tables, reports or streaming state write them below the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each call takes
a fresh sub-folder, so reruns never collide and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Raises when the session names none: a machine-local temporary folder would
    not be visible to every executor of a cluster.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach (SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for output ``name``."""
    return f"{checkpoint_root(spark)}/reelstats/{name}-{uuid.uuid4().hex}"
