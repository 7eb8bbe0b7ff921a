"""Where jobs keep their stored tables and streaming checkpoints.

Every stored table and checkpoint lives under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a private
scratch folder, so tests and notebooks run without configuration; a cluster session must
name a shared folder, never a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """All jobs read, bucket and print times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; created only for a local session that lacks one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job; a fresh one when no run id is given."""
    run = run_id or uuid.uuid4().hex
    return f"{shared_root(spark)}/{job}/{run}"


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions aim at ``partition_bytes`` each (at least three waves of tasks), file
    splits match that size, and adaptive execution may merge small partitions, split skewed
    join partitions and switch joins to broadcast once it has measured a side.  Pass the
    result to ``SparkSession.builder.config(map=...)``.
    """
    shuffle = max(total_cores * 3, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
