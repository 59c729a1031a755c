"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting and partition coalescing. ``master`` is left to spark-submit.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A form that repeats a key is read with the key's last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpoints cut the lineage of ordered numbering and of the dose rounds;
    # let Spark delete each one once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream de-duplication state (one key per submission or event) can grow
    # past memory; RocksDB keeps it on local disk with checkpointed snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "vaxspark", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the registry's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh scratch folder; on a cluster a machine-local folder would
    not be visible to the executors, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="vaxspark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "vaxspark", purpose, uuid.uuid4().hex)


def sizing_conf(fact_bytes: int, cores: int, partition_bytes: int = 256 << 20, max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan settings for a registry whose dose facts take
    ``fact_bytes`` on disk, run on ``cores`` task slots.

    Shuffle partitions are sized so one holds about ``partition_bytes`` of a
    shuffle of the whole facts (jobs prune columns, so most shuffles are
    smaller), never fewer than two waves of tasks and never more than
    ``max_partitions`` (shuffle bookkeeping grows with maps times reducers).
    Adaptive execution then merges small partitions and splits skewed ones.
    """
    wanted = -(-fact_bytes // partition_bytes)
    partitions = min(max_partitions, max(2 * cores, wanted))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
