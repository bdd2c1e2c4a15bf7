"""How claims are reported over time, and what that says about claims still to come.

Everything is computed from one row per claim month and delay, so it stays as
small as the square of the number of months, whatever the number of claims.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import calendar_date, utc_date
from claimwise.functions.typing import empty_to_null, money

AMOUNT = "decimal(22,2)"


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def reporting_delays(arrivals: DataFrame) -> DataFrame:
    """Claims and amounts per claim month and months until arrival, with the amount reported up to then.

    `arrivals` has one row per claim: first_timestamp and the texts claim_date and claim_amount. Claims without
    a readable date share one row whose month and delay are null."""
    date = calendar_date(F.col("claim_date"))
    delay = _months(utc_date(F.col("first_timestamp"))) - _months(date)
    amount = money(empty_to_null(F.col("claim_amount")), "claim_amount")
    cells = arrivals.select(F.trunc(date, "month").alias("claim_month"), delay.cast("int").alias("delay_months"),
                            amount.alias("amount")).groupBy("claim_month", "delay_months").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("amount_total"))
    so_far = Window.partitionBy("claim_month").orderBy("delay_months").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("cumulative_amount", F.sum("amount_total").over(so_far).cast(AMOUNT))


def claim_reserves(delays: DataFrame, valuation: datetime.date) -> DataFrame:
    """What each month's claims will cost in the end, judged at the end of the valuation month.

    `delays` comes from `reporting_delays`. Each month's reported amount grows by the factors that older months
    showed at the same age (the chain-ladder method); what really came later is beside it."""
    at = valuation.year * 12 + valuation.month
    cells = (delays.withColumn("age", F.lit(at) - _months(F.col("claim_month"))).filter("age >= 0")
             .select("claim_month", "age", F.greatest("delay_months", F.lit(0)).alias("delay"), "amount_total"))
    reported = F.col("delay") <= F.col("age")
    months = cells.groupBy("claim_month", "age").agg(
        F.count(F.when(reported, 1)).alias("cells"),
        F.coalesce(F.sum(F.when(reported, F.col("amount_total"))), F.lit(0)).cast(AMOUNT).alias("reported_amount"),
        F.coalesce(F.sum(F.when(~reported, F.col("amount_total"))), F.lit(0)).cast(AMOUNT).alias("later_amount"),
    ).filter("cells > 0").drop("cells")
    # The reported amount of every month at every age that it has reached.
    by_delay = cells.groupBy("claim_month", "delay").agg(F.sum("amount_total").alias("amount"))
    by_age = Window.partitionBy("claim_month").orderBy("delay")
    grown = (months.select("claim_month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
             .join(by_delay, ["claim_month", "delay"], "left")
             .withColumn("amount", F.sum(F.coalesce("amount", F.lit(0))).over(by_age))
             .withColumn("next", F.lead("amount").over(by_age)).filter("delay < age"))
    below = F.sum("amount").cast("double")
    factors = grown.groupBy("delay").agg(
        F.when(below > 0, F.sum("next").cast("double") / below).otherwise(1.0).alias("factor"))
    # One row per age; the window runs over a few hundred rows at most.
    ages = months.select(F.col("age").alias("delay")).distinct().join(factors, "delay", "full")
    oldest_first = Window.partitionBy(F.lit(0)).orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, 0)
    growth = ages.select(F.col("delay").alias("age"),
                         F.product(F.coalesce("factor", F.lit(1.0))).over(oldest_first).alias("growth_factor"))
    expected = F.col("reported_amount").cast("double") * F.col("growth_factor")
    return months.join(growth, "age").select("claim_month", "reported_amount", "growth_factor",
                                             expected.alias("expected_amount"), "later_amount")
