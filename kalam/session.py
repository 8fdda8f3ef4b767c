"""Session helpers: a tuned builder and the shared working folder.

Jobs that persist state (stores, streaming checkpoints, lineage cuts) write
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
points at shared storage; it is read from the session and never overridden.
Only when it is unset (a local session) does ``work_dir`` create a fresh
folder of its own and register it as the checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for large clusters: many initial shuffle partitions that adaptive
# execution coalesces to ~256 MB each, 256 MB file splits, skewed partitions
# split at runtime, and RocksDB for streaming state.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "kalam",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  cluster: bool = False) -> SparkSession:
    """Return a session with UTC time, adaptive execution and Arrow enabled.

    ``cluster`` adds ``CLUSTER_CONF`` (sizing for large inputs).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def join_path(base: str, *parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes such as s3a:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when
    the cluster names one. Otherwise creates a new local folder and registers
    it as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kalam-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return join_path(checkpoint_root(spark), "kalam", f"{job}-{uuid.uuid4().hex}")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared folder, for results that are read several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
