"""Bursts of claims: one customer's claims that each arrive soon after the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def claim_bursts(arrivals: DataFrame, gap_days: int = 7, least: int = 3) -> DataFrame:
    """Bursts of at least `least` claims, from one row per claim: customer_id, first_timestamp and amount.

    A claim more than `gap_days` after its predecessor starts a new burst. No gap within a UTC day is that long,
    so claims are added up by day first, and a customer's row of days is as long as the time span at most."""
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    micros = F.unix_micros("first_timestamp")
    days = (arrivals.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", F.floor(micros / DAY).alias("day"))
            .agg(F.min("first_timestamp").alias("start"), F.max("first_timestamp").alias("end"),
                 F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("amount")))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    since = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = (days.withColumn("new", F.coalesce((since > gap_days * DAY).cast("int"), F.lit(1)))
                .withColumn("burst", F.sum("new").over(in_order)))
    return numbered.groupBy("customer_id", "burst").agg(
        F.min("start").alias("burst_start"), F.max("end").alias("burst_end"), F.sum("claims").alias("claim_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount_total"),
    ).filter(F.col("claim_count") >= least).drop("burst")
