"""Distinct claimants over any range of days, from one stored sketch per day.

Sketches of several days can be merged, and a customer who claims on many of
them still counts once. So the claims are read once, and every later question
about a range of days reads the sketches of those days alone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import calendar_date
from claimwise.operators.claims import customer_ids

SKETCH_SIZE = 14  # 2 ** 14 registers: a standard error below 1 %, at most 16 KB a day


def daily_claimants(clean: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """claim_date and a sketch of the customers with a policy who claimed on that day."""
    days = clean.select("customer_id", calendar_date(F.col("claim_date")).alias("claim_date")).distinct()
    known = days.filter("claim_date IS NOT NULL").join(customer_ids(policy_ids), "customer_id", "left_semi")
    return known.groupBy("claim_date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("claimants"))


def claimants_between(daily: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """distinct_customers: the estimate for the days from `first` to `last`, both included."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("claimants")).cast("double")
    return daily.filter(F.col("claim_date").between(first, last)).agg(
        F.coalesce(merged, F.lit(0.0)).alias("distinct_customers"))


def recent_claimants(daily: DataFrame, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """The estimate for the last n days up to each day with a claim, for every n of `windows`.

    Each window length is one task over one row per day."""
    day = F.datediff("claim_date", F.lit(datetime.date(1970, 1, 1)))
    sized = daily.select("claim_date", "claimants", day.alias("day"),
                         F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    estimates = [F.when(F.col("window_days") == n, F.hll_sketch_estimate(F.hll_union_agg("claimants").over(
        Window.partitionBy("window_days").orderBy("day").rangeBetween(1 - n, 0)))) for n in windows]
    return sized.select("claim_date", "window_days", F.coalesce(*estimates).cast("double").alias("distinct_customers"))
