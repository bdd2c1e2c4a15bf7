"""Premium pricing and risk scoring of cleaned policies.

Money is exact: the base premium is DECIMAL(12,2), the surcharge rate a
DECIMAL(3,2) sum, and the product is rounded half up to cents before the
status test, so no binary floating point error reaches a served value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.rules import (
    HIGH_PREMIUM_ABOVE, RISK_BANDS, RISK_RULES, SURCHARGE_RULES, band, weighted_sum,
)
from claimwise.functions.typing import money
from claimwise.schemas import MONEY


def adjustment_rate(rules=SURCHARGE_RULES) -> Column:
    """Total surcharge rate as DECIMAL(3,2): the sum of the rates that apply."""
    return weighted_sum(rules).cast("decimal(3,2)")


def final_premium(base: Column, rate: Column) -> Column:
    """base x (1 + rate), computed exactly, rounded half up to cents."""
    return money(F.round(base * (F.lit(1) + rate), 2), "Final_Premium")


def premium_status(final: Column) -> Column:
    return F.when(final > F.lit(HIGH_PREMIUM_ABOVE), F.lit("High")).otherwise(F.lit("Normal"))


def risk_score(rules=RISK_RULES) -> Column:
    return weighted_sum(rules).cast("int")


def risk_level(score: Column, bands=RISK_BANDS) -> Column:
    return band(score, bands)


def price_premiums(policies: DataFrame) -> DataFrame:
    """Premium result columns for policies with a DECIMAL(12,2) Annual_Premium."""
    rate = adjustment_rate()
    base = F.col("Annual_Premium").cast(MONEY)
    final = final_premium(base, rate)
    return (policies.select(F.col("id"), base.alias("Base_Premium"), final.alias("Final_Premium"))
            .withColumn("Premium_Status", premium_status(F.col("Final_Premium"))))


def score_risk(policies: DataFrame) -> DataFrame:
    """Risk result columns: additive points and their band."""
    return (policies.select(F.col("id"), risk_score().alias("Risk_Score"))
            .withColumn("Risk_Level", risk_level(F.col("Risk_Score"))))


def rate_policies(policies: DataFrame, keep: tuple = ()) -> DataFrame:
    """Premium and risk columns side by side, from one pass over the policies, then their columns `keep`."""
    rate = adjustment_rate()
    base = F.col("Annual_Premium").cast(MONEY)
    rated = policies.select(
        F.col("id"),
        base.alias("Base_Premium"),
        final_premium(base, rate).alias("Final_Premium"),
        risk_score().alias("Risk_Score"), *keep,
    )
    return rated.select(
        "id", "Base_Premium", "Final_Premium",
        premium_status(F.col("Final_Premium")).alias("Premium_Status"),
        "Risk_Score",
        risk_level(F.col("Risk_Score")).alias("Risk_Level"), *keep,
    )


def premium_subtotals(policies: DataFrame, dimensions: list[str]) -> DataFrame:
    """Policies, premium total and High policies for every combination of every subset of `dimensions`.

    `grouped_by` names the subset. The policies are added up once by all dimensions; the subtotals are made
    from these sums, so the larger part of the work does not grow with the number of subsets."""
    high = F.count(F.when(F.col("Premium_Status") == "High", 1))
    finest = rate_policies(policies, tuple(dimensions)).groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("policies"), F.sum("Final_Premium").alias("total"), high.alias("high"))
    used = [F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]
    return finest.cube(*dimensions).agg(
        F.concat_ws(",", *used).alias("grouped_by"), F.sum("policies").alias("policy_count"),
        F.sum("total").cast("decimal(22,2)").alias("premium_total"), F.sum("high").alias("high_count"),
    ).select("grouped_by", *dimensions, "policy_count", "premium_total", "high_count")
