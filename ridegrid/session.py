"""Session settings and shared storage locations for jobs.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


# Settings for large clusters (hundreds of executors, tables of many terabytes).
# Shuffles start wide and adaptive execution merges them down to about
# 256 MB per task, or splits a skewed partition; input splits are 256 MB;
# sides under 64 MB (by Spark's size estimate) are broadcast; streaming state
# lives in RocksDB so a large key space does not sit on the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ridegrid",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Timestamps in the trip data carry no zone, so the session zone is pinned
    to UTC to keep date arithmetic on zoned values (message publish times)
    stable. Adaptive execution coalesces small shuffles and splits skewed
    partitions at run time. ``cluster`` adds :data:`CLUSTER_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    Raises when neither is set: jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every "
            "executor can reach before running jobs that keep state")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ridegrid/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC (publish dates are UTC calendar dates)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_arrow_batches(spark: SparkSession, size: str = "2m") -> None:
    """Send Python workers about ``size`` at once, or one row if that is longer, unless the
    session has a bound of its own.

    Executor and worker each hold whole batches, and keep much of that memory for later
    stages. Spark's own bound, 64 MB, lets 10,000 long texts into one batch.
    """
    if spark.conf.get(ARROW_BATCH_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_KEY, size)
