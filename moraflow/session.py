"""Spark session settings the jobs are tuned for, and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Coalesce small shuffle partitions toward the advisory size rather than toward core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Ranked reports checkpoint their sorted rows; drop those files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle partitions so each holds about 128 MB of the largest input.

    Adaptive execution later merges the small ones, so erring high is cheap;
    erring low makes tasks spill.  For 100 TB of payments this gives the cap.
    """
    wanted = -(-int(input_bytes) // PARTITION_BYTES)
    return max(minimum, min(maximum, wanted))


def build_session(master: str | None = None, app: str = "moraflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in TUNING.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured.  Only a local-mode session
    without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="moraflow-ckpt-")
    sc.setCheckpointDir(configured)
    return configured
