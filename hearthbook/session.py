"""Spark session settings the library relies on, and where jobs may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock (ledger times are wall times),
# ANSI arithmetic (guarded with try_* where input is dirty) and adaptive
# execution so shuffle partitions are coalesced and skewed joins are split.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (one row per account, day, goal or uploaded line) lives in
    # RocksDB off the JVM heap, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, min_partitions: int = 200) -> dict[str, str]:
    """Shuffle settings for a run over ``input_bytes`` of stored tables.

    The initial shuffle width gives each partition about 256 MB of input
    (so partial aggregates and sorts fit in executor memory and spill
    rarely); adaptive execution then coalesces small partitions and splits
    skewed ones.
    """
    width = max(min_partitions, input_bytes // ADVISORY_PARTITION_BYTES + 1)
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(ADVISORY_PARTITION_BYTES * 4),
    }


def build_session(master: str | None = None, app_name: str = "hearthbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``master`` is left to the cluster launcher when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="hearthbook-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hearthbook-out/{job}-{uuid.uuid4().hex}"
