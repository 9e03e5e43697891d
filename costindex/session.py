"""Session helpers: a tuned local/cluster session and the table store.

Jobs write the tables they publish under ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Stored tables and stream checkpoints last
across runs; intermediates go to the folder of the current SparkContext.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORE_FOLDER = "costindex_store"


def build_session(
    master: str | None = None,
    app_name: str = "costindex",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive query execution coalesces small shuffle partitions, turns joins
    into broadcast joins once a side is measured small at runtime, and splits
    skewed join partitions.  ``shuffle_partitions`` should be sized so that a
    partition stays well below executor memory at the target scale.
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
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if (master or "").startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf["spark.driver.memory"] = "16g"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this run.

    Taken from the session (``spark.checkpoint.dir`` or an explicit
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    private folder, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="costindex-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder; costindex stores its tables there"
    )


def store_path(spark: SparkSession, table: str) -> str:
    """Location of a stored table; later runs with the same setting find it again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, STORE_FOLDER, table)


def default_parallelism(spark: SparkSession) -> int:
    """Number of buckets for distributed ordered scans."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
