"""Named input tables stored as Parquet under one folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.schemas import BRANCH_TABLES


class TableFolder:
    """Reads the policy export, the branch claim exports, the topic dumps and the
    stored serving rows from one folder. Reads are lazy, so Spark prunes columns
    and pushes filters into each scan."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("table folder is unset")
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def policies(self) -> DataFrame:
        return self.read("policy_rows")

    def branches(self) -> dict[str, DataFrame]:
        """The four branch exports by table name, in reading order."""
        return {name: self.read(name) for name in BRANCH_TABLES}

    def branch_paths(self) -> dict[str, str]:
        return {name: self.path(name) for name in BRANCH_TABLES}
