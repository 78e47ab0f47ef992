"""Session defaults and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job in this package is written for.  They are set on the
# session rather than hard-coded into plans so that a cluster can override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running totals per word, ids seen, per-vector state) can
    # grow with the data: keep it in RocksDB and commit changelogs per batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyline", **conf: str) -> SparkSession:
    """Create or reuse a session with the package's recommended settings.

    ``conf`` entries override the defaults (keys use underscores or dots).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and written tables go below it, never to a
    machine-local temporary folder.  Raises if the session names none.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() appends a per-application folder; its parent is shared.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tallyline/{job}/{uuid.uuid4().hex}"


def cluster_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and split sizes for a job reading ``input_bytes`` on ``executor_cores`` cores.

    The initial shuffle width gives each reduce task about
    ``target_partition_bytes`` of input (at least two waves of the cluster's
    cores, at most 100,000 partitions); adaptive execution then merges small
    partitions and splits skewed ones around the same advisory size.  Scan
    splits use the same size, so a task's input fits comfortably in executor
    memory.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = int(min(100_000, max(2 * executor_cores, by_size)))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": size,
    }
