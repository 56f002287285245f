"""Session construction and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or load targets put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage (HDFS, S3, ...) so that any executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "filmfold",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the film jobs.

    AQE is on so that joins against small aggregates become broadcast joins
    only after their real size is known, and skewed shuffle partitions (one
    film holding a large share of all ratings) are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    On a cluster the setting is required: a machine-local folder would not be
    visible to other executors or survive the loss of this host.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so that "
            "checkpoints and load targets survive executor loss")
    folder = tempfile.mkdtemp(prefix="filmfold-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the shared working folder."""
    base = shared_dir(spark)
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
