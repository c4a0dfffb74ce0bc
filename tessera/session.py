"""Session helpers: where jobs may write intermediate and output folders.

Jobs that cut lineage or write intermediate text need a folder every executor
can reach. On a cluster that is the shared folder named by the session setting
``spark.checkpoint.dir``; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` and falls back to the directory set through
    ``SparkContext.setCheckpointDir``. Raises if neither is set, because
    reliable checkpoints and intermediate outputs need a shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server applies spark.checkpoint.dir itself
        context = None
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of ``job``.

    Nothing is created here; Spark writers create the folder on first write.
    A new name per run means no job ever has to delete earlier output.
    """
    return f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size buckets and repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
