"""Update-mode streaming aggregates kept as a changelog folder.

Spark keeps the per-key aggregation state in its state store (checkpointed,
so it survives restarts). Each micro-batch emits only the keys it changed;
`foreachBatch` writes them to `<folder>/batch=<id>`, replacing that batch's
folder, so a replayed batch overwrites rather than duplicates. The current
result is the row of each key from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.streaming.runner import StreamReport, run_available, state_partitions


def write_batch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def run_aggregate(spark: SparkSession, grouped, aggs: list[Column], folder: str, checkpoint: str) -> StreamReport:
    """Run `grouped.agg(*aggs)` in update mode into a changelog folder."""
    result = grouped.agg(*aggs)
    return run_available(spark, lambda trigger: trigger(
        result.writeStream.outputMode("update").foreachBatch(write_batch(folder))
        .option("checkpointLocation", checkpoint)).start(), state_partitions(spark))


def latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current row of every key: its row from the latest batch that changed it."""
    changes = spark.read.parquet(folder)
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_row")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
