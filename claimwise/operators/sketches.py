"""Approximate summaries that merge partial sketches across tasks.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles use
Spark's mergeable quantile summaries (`percentile_approx`); both keep a
bounded sketch per task and group, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of `column` per `group`, as a double."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, column: str, qs: list[float], group: str | None = None,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile q (and group): an input value whose rank is within 1/accuracy of q."""
    pct = F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v")
    grouped = df.groupBy(group).agg(pct) if group else df.agg(pct)
    keys = [group] if group else []
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (grouped.select(*keys, F.explode(zipped).alias("_qv"))
            .select(*keys, F.col("_qv.q").cast("double").alias("q"), F.col("_qv.v").alias(column)))


def heavy_keys(counts: DataFrame, key: str, share: float) -> DataFrame:
    """Keys whose count `n` is at least `share` of the total, with their share.

    `counts` holds one row per key (already aggregated, so it is small next to
    the rows it summarises); the total is a scalar subquery, not a join.
    """
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select(key, (F.col("n").cast("double") / total.cast("double")).alias("claim_share")))
