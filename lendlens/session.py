"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall-clock semantics for the
# zone-less timestamps, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast switching from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lendlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Input bytes per shuffle partition when partitions are sized from the input
# volume. Shuffled rows are larger than their compressed Parquet form, so this
# keeps a reducer's share of the widest shuffle well within executor memory.
INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, per_partition: int = INPUT_BYTES_PER_PARTITION,
                           minimum: int = 8) -> int:
    """About one shuffle partition per ``per_partition`` bytes of input, at least ``minimum``.

    The widest shuffles of the jobs (per-order and per-install de-duplication,
    the per-user aggregates and the joins back) move at most the scanned
    columns of one input table, so sizing from the input volume keeps every
    reducer bounded as the data grows; adaptive execution merges the
    partitions that turn out small.
    """
    return max(minimum, math.ceil(input_bytes / per_partition))


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files below ``paths``, from a file-system listing (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def size_shuffles(spark: SparkSession, *paths: str, per_partition: int = INPUT_BYTES_PER_PARTITION) -> int:
    """Set the session's shuffle partitions from the volume of the input folders; returns the count.

    Also sets the advisory size that adaptive execution coalesces towards, so
    small runs still end with few, full partitions.
    """
    n = shuffle_partitions_for(input_bytes(spark, *paths), per_partition)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(per_partition))
    return n


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged tables, streaming checkpoints and ``DataFrame.checkpoint`` files go
    there, so every executor (and a restarted job) can read them. When the
    setting is absent and Spark runs in local mode, a fresh folder is created
    and recorded in the session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="lendlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/lendlens/{kind}/{name}/{uuid.uuid4().hex}"
