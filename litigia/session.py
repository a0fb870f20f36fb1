"""Session set-up and the shared work folder.

Jobs that store layers or cut lineage need a folder every executor can
reach. It is read from the session: `litigia.work.dir` if set, else the
cluster's `spark.checkpoint.dir`. A machine-local temporary folder is never
used implicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "litigia.work.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed partitions; input
# splits are kept small because parsing case text is CPU-bound, so more,
# shorter tasks spread it better; the session time zone is pinned so dates
# and day windows are UTC everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored layers and checkpoints, as configured on the session."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or litigia.work.dir) to a folder all executors can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a reliable directory; returns the shared folder."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/litigia/{job}/run-{uuid.uuid4().hex[:12]}"
