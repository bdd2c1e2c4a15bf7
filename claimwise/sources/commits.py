"""Numbered folders that count only once they are written whole.

Spark puts a `_SUCCESS` file into a folder when the job that writes it has
committed all its files. A folder without that file, left by a run that broke
off at any point, is passed over, so readers see each write whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _entries(spark: SparkSession, root: str) -> tuple:
    """The file system of `root` and the names of the folders there, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def committed(spark: SparkSession, root: str) -> list[str]:
    """The names of the folders under `root` that are whole, oldest first."""
    fs, names = _entries(spark, root)
    return [n for n in names if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]


def commit(df: DataFrame, root: str, kind: str, partition_by: tuple = ()) -> str:
    """Write `df` as the next folder under `root`; returns its path.

    The name holds a running number and `kind`. A second writer that takes the same number and kind fails."""
    names = _entries(df.sparkSession, root)[1]
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    path = f"{root}/{number:010d}-{kind}"
    df.write.option(_MARKER, "true").partitionBy(*partition_by).parquet(path)
    return path
