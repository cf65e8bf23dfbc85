"""Session helpers: the shared work folder and small bounded lookups."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them below this
    folder.  A local session without the setting gets a fresh folder of its
    own; on a cluster the setting is required, since a machine-local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a shared folder before running brandlens jobs"
        )
    path = tempfile.mkdtemp(prefix="brandlens-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small lookup table, refusing one larger than ``limit`` rows.

    Used for fixed lookups (brand list, modifier words, lexicon) that are
    compiled into expressions; the check keeps an unexpectedly large table
    from being shipped with every task.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to inline")
    return rows
