"""Spark session settings shared by every job.

All jobs treat timestamps as UTC instants, so the session time zone is UTC.
Adaptive query execution re-plans joins and coalesces shuffle partitions at
run time; skew-join splitting protects joins on hot keys (the hot product,
crawler devices).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "souk",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in CLUSTER_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every date in these jobs is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, never
    on an executor's local disk, so a lost executor does not lose them.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example an object-store prefix)")
    return path


def output_dir(spark: SparkSession, source_root: str, name: str) -> str:
    """A stable output folder for job ``name`` run over the tables at ``source_root``.

    The folder sits in the shared folder and is keyed by the input location,
    so reruns over the same input overwrite the same table.
    """
    tag = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    base = shared_dir(spark).rstrip("/")
    return f"{base}/souk-tables/{tag}/{name}"
