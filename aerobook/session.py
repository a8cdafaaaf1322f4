"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, partition coalescing, skew-join splitting) and ANSI casts.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Change-feed deduplication keeps one state entry per change id without a
    # watermark; RocksDB holds such state on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * 1024 ** 2) -> dict:
    """Partition sizing for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    The initial shuffle width gives every task about ``target_partition_bytes``
    of the largest input (at least two tasks per core); adaptive execution then
    merges small partitions toward the same advisory size and splits skewed
    ones, so partitions fit executor memory without spilling.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str | None = None, app_name: str = "aerobook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for snapshots, checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh local folder, which is then also registered as the
    checkpoint folder; on a cluster, executors would not share it, so the setting
    is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="aerobook-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if it does not exist; other errors pass."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(place) if fs.exists(place) else None


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of all files in these folders."""
    conf, places = spark._jsc.hadoopConfiguration(), [spark._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return sum(place.getFileSystem(conf).getContentSummary(place).getLength() for place in places)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder within one file system."""
    path, to = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (path, to))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(to.getParent())
    if not fs.rename(path, to):
        raise OSError(f"{path} could not be moved to {to}")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/aerobook/{job}/{uuid.uuid4().hex}"
