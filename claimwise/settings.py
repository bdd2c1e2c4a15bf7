"""Locations for intermediate and result folders.

Jobs that need scratch space (landed topics, staged results, stream progress)
place it under the cluster's shared checkpoint folder, read from the session
(`spark.checkpoint.dir`). Only a local-mode session without that setting gets
a fresh temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="claimwise-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/claimwise/{label}-{uuid.uuid4().hex[:12]}"


# Runtime SQL settings suited to large exports: adaptive execution re-plans
# joins from measured sizes, merges small shuffle partitions, and splits
# skewed join partitions; scans split files into 256 MB tasks.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Opt-in: set SCALE_SETTINGS (and the shuffle partition count) on a session."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
