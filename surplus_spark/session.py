"""Session settings and the shared work folder.

Jobs that write intermediate tables (CSV exports, fitted state, stream
checkpoints, split stores) write them under the cluster's shared checkpoint
folder, read from ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh folder of its own; a cluster session without it is an
error, since a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "surplus") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="surplus-checkpoints-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def target_partitions(spark: SparkSession, rows: int, factor: int = 2, rows_per_task: int = 20_000) -> int:
    """Partition count for CPU-heavy row-local work (the projection folds): one for every
    ``rows_per_task`` rows, and enough to keep every core busy."""
    return max(int(spark.sparkContext.defaultParallelism) * factor, -(-rows // rows_per_task))
