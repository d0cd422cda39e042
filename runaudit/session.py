"""Session settings the jobs rely on, and where the jobs keep their tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Options every session running these jobs should carry: UTC everywhere,
# adaptive execution for runtime re-planning (coalescing, skew splits,
# broadcast conversion behind measured sizes).
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "runaudit") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one only for a local session.

    On a cluster the folder must be shared storage named by the cluster's own
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so a non-local session without the setting is an error.
    """
    value = checkpoint_dir(spark)
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    value = tempfile.mkdtemp(prefix="runaudit-checkpoint-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir() or value


def store_root(spark: SparkSession) -> str:
    """Root folder of the audit tables written by the jobs.

    ``runaudit.store.dir`` wins when set; otherwise the tables live under the
    checkpoint folder, which is shared storage on a cluster.
    """
    value = spark.conf.get("runaudit.store.dir", None)
    if value:
        return value
    return os.path.join(ensure_checkpoint_dir(spark), "runaudit-store")
