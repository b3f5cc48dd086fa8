"""Where jobs keep what they write.

Jobs write their tables (clean records, quarantines, logs, catalogs) under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run writes
into a fresh sub-folder, so nothing written earlier is ever overwritten or
removed. A local session without a checkpoint folder (a test) gets one in a
new temporary folder; a cluster session must name a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="screenwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty location for one output of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/screenwise/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage (reliable checkpoint).

    Used where an intermediate result feeds several passes (bucket bounds,
    totals, the final window): later passes read the checkpoint files in the
    shared folder instead of recomputing the upstream plan, and survive the
    loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
