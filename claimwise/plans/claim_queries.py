"""Named queries over the branch claim exports. Each takes (spark, table folder); those built
on the shared frames also accept prepared `Inputs` in place of the folder.

Per-customer summaries aggregate *before* the policy-id semi-join, so a fleet
customer holding a large share of claims is combined map-side rather than
shuffled row by row; row-level outputs use the salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.dates import iso_date
from claimwise.functions.missing import any_missing
from claimwise.operators import active
from claimwise.operators import claims as claim_ops
from claimwise.operators.rating import adjustment_rate, final_premium, risk_level, risk_score
from claimwise.operators.skew import mark_members, salted_join
from claimwise.plans import jobs
from claimwise.plans.inputs import Inputs, inputs_for
from claimwise.schemas import CLAIM_COLUMNS, CLAIM_REQUIRED, CLAIMS_OUTPUT, CLAIMS_SCHEMA, MONEY
from claimwise.settings import run_folder
from claimwise.sources.csv_files import read_parts, write_csv
from claimwise.sources.tables import TableFolder

SUM_TYPE = T.DecimalType(22, 2)

# Claim statuses summed in their own column; every other spelling is 'other'.
STATUS_COLUMNS = {"Approved": "approved_amount", "Pending": "pending_amount", "Rejected": "rejected_amount"}


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Complete branch rows, one per exact claim_id, amounts exact."""
    return inputs_for(spark, folder).clean_claims


def claims_drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked branch rows with all six fields present; repeats stay."""
    return claim_ops.complete_claims(inputs_for(spark, folder).stacked_claims)


def valid_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned claims of known policy ids."""
    return inputs_for(spark, folder).valid_claims


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned claims whose customer matches no policy row."""
    inputs = inputs_for(spark, folder)
    return claim_ops.orphan_claims(inputs.clean_claims, inputs.policy_ids)


def claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the claims job into a fresh folder and return the written totals."""
    tables = TableFolder(spark, folder)
    out = run_folder(spark, "claims")
    jobs.claims_job(spark, tables.path("policy_rows"), tables.branch_paths(), out)
    return read_parts(spark, out, CLAIMS_SCHEMA)


def dropped_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the claim totals and, next to them, every branch row that does not reach them."""
    inputs = inputs_for(spark, folder)
    out = run_folder(spark, "claims-quarantine")
    write_csv(inputs.claim_totals.select(*CLAIMS_OUTPUT), f"{out}/claims")
    dropped = claim_ops.dropped_claims(inputs.tagged_claims, inputs.policy_ids)
    dropped.select("source_table", *CLAIM_COLUMNS, "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_claim_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids on two or more branch rows: rows, files and distinct amounts."""
    tagged = inputs_for(spark, folder).tagged_claims.filter(F.col("claim_id").isNotNull())
    return (tagged.groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.size(F.collect_set("source_table")).alias("table_count"),  # at most one entry per branch file
                 F.countDistinct("claim_amount").alias("amount_count"))
            .filter(F.col("row_count") >= 2))


def cross_branch_refilings(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids found in two or more branch files, and whether their amounts disagree.

    The table list per id holds at most one entry per branch file, so the set
    collected per group is bounded by the number of files.
    """
    tagged = inputs_for(spark, folder).tagged_claims.filter(F.col("claim_id").isNotNull())
    grouped = tagged.groupBy("claim_id").agg(
        F.array_sort(F.collect_set("source_table")).alias("source_tables"),
        F.min("claim_amount").alias("_lo"), F.max("claim_amount").alias("_hi"))
    return (grouped.filter(F.size("source_tables") >= 2)
            .select("claim_id", "source_tables",
                    F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("amount_conflict")))


def branch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch file: rows, incomplete rows, repeated rows and rows of unknown customers.

    Rows are first collapsed to distinct rows with their multiplicity (nulls
    compare equal), so membership of customer ids is tested once per distinct
    row, through the skew-safe join.
    """
    inputs = inputs_for(spark, folder)
    tagged = inputs.tagged_claims
    distinct_rows = tagged.groupBy("source_table", *CLAIM_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flagged = distinct_rows.withColumn("_incomplete", any_missing(distinct_rows, CLAIM_REQUIRED))
    flagged = mark_members(flagged, claim_ops.customer_ids(inputs.policy_ids), "customer_id", "_known")
    n = F.col("n")
    return (flagged.groupBy(F.col("source_table").alias("table_name"))
            .agg(F.sum(n).alias("row_count"),
                 F.sum(F.when(F.col("_incomplete"), n).otherwise(0)).alias("incomplete_rows"),
                 F.sum(n - 1).alias("repeated_rows"),
                 F.sum(F.when(F.col("customer_id").isNotNull() & ~F.col("_known"), n).otherwise(0))
                 .alias("unknown_customer_rows"))
            .select("table_name", *[F.col(c).cast("bigint") for c in
                                    ("row_count", "incomplete_rows", "repeated_rows", "unknown_customer_rows")]))


def _by_column(inputs: Inputs, column: str | Column, name: str) -> DataFrame:
    """Valid claims per value of `column`: claim count and exact amount sum."""
    clean = inputs.clean_claims.withColumn(name, column if isinstance(column, Column) else F.col(column))
    pre = claim_ops.per_customer(clean, inputs.policy_ids, name,
                                 n=F.count(F.lit(1)), amount=F.sum("claim_amount"))
    return pre.groupBy(name).agg(F.sum("n").alias("claim_count"),
                                 F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
                                 F.count(F.lit(1)).alias("customer_count"))


def claims_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid claims per branch as written: claims, amount and distinct customers."""
    return _by_column(inputs_for(spark, folder), "branch", "branch")


def claims_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Valid claims per status as written: claims and amount."""
    return _by_column(inputs_for(spark, folder), "claim_status", "claim_status").drop("customer_count")


def claims_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid claims per calendar month of an ISO claim date; other dates form one null row."""
    month = F.trunc(iso_date(F.col("claim_date")), "month")
    return _by_column(inputs_for(spark, folder), month, "claim_month").drop("customer_count")


def claim_status_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's total split into approved, pending, rejected and other amounts."""
    inputs = inputs_for(spark, folder)
    amount = F.col("claim_amount")
    known = F.col("claim_status").isin(list(STATUS_COLUMNS))
    parts = {col: F.sum(F.when(F.col("claim_status") == status, amount).otherwise(F.lit(0).cast(MONEY)))
             for status, col in STATUS_COLUMNS.items()}
    parts["other_amount"] = F.sum(F.when(~known, amount).otherwise(F.lit(0).cast(MONEY)))
    parts["claim_count"] = F.count(F.lit(1))
    pre = claim_ops.per_customer(inputs.clean_claims, inputs.policy_ids, **parts)
    return pre.select("customer_id", *[F.col(c).cast(SUM_TYPE).alias(c) for c in
                                       ("approved_amount", "pending_amount", "rejected_amount", "other_amount")],
                      "claim_count")


def top_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the largest claim totals, ranked."""
    totals = inputs_for(spark, folder).claim_totals.select(*CLAIMS_OUTPUT)
    order = [F.col("Total_Claim_Amount").desc(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(100)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *CLAIMS_OUTPUT)


def claimants_without_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a claim total but no cleaned policy."""
    inputs = inputs_for(spark, folder)
    rated_ids = inputs.clean_policies.select(F.col("id").alias("customer_id"))
    return inputs.claim_totals.select(*CLAIMS_OUTPUT).join(rated_ids, "customer_id", "left_anti")


def policy_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Premium, risk and claims side by side per cleaned policy (both sides keyed uniquely)."""
    inputs = inputs_for(spark, folder)
    totals = inputs.claim_totals.withColumnRenamed("customer_id", "id")
    joined = inputs.rated.join(totals, "id", "left")
    return joined.select("id", "Final_Premium", "Premium_Status", "Risk_Score", "Risk_Level",
                         "Total_Claim_Amount", F.coalesce(F.col("claim_count"), F.lit(0)).alias("claim_count"))


def loss_ratio_by_risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed amounts against final premiums per risk level."""
    overview = policy_overview(spark, folder)
    agg = overview.groupBy("Risk_Level").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("Final_Premium").cast(SUM_TYPE).alias("premium_total"),
        F.sum(F.coalesce(F.col("Total_Claim_Amount"), F.lit(0).cast(MONEY))).cast(SUM_TYPE).alias("claims_total"))
    ratio = F.when(F.col("premium_total") != 0,
                   F.col("claims_total").cast("double") / F.col("premium_total").cast("double"))
    return agg.withColumn("loss_ratio", ratio)


def claims_with_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid claim with its customer's risk level and premium status (null if unrated).

    One lookup row per policy id carries the rating when the policy is cleaned,
    so a single skew-safe inner join both validates and annotates each claim.
    """
    inputs = inputs_for(spark, folder)
    ratings = inputs.rated.select(F.col("id").alias("customer_id"), "Risk_Level", "Premium_Status")
    lookup = claim_ops.customer_ids(inputs.policy_ids).join(ratings, "customer_id", "left")
    joined = salted_join(inputs.clean_claims, lookup, "customer_id", "inner")
    return joined.select("claim_id", "customer_id", "claim_amount", "claim_status", "branch",
                         "Risk_Level", "Premium_Status")


def served_premium_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored premium rows that disagree with the current export's premium."""
    inputs = inputs_for(spark, folder)
    stored = inputs.tables.read("premium_served").select(
        "id", F.col("Base_Premium").alias("stored_base"), F.col("Final_Premium").alias("stored_final"),
        F.col("Premium_Status").alias("stored_status"))
    current = inputs.rated.select(
        "id", F.col("Base_Premium").alias("current_base"), F.col("Final_Premium").alias("current_final"),
        F.col("Premium_Status").alias("current_status"))
    j = stored.join(current, "id")
    differs = (~F.col("stored_base").eqNullSafe(F.col("current_base"))
               | ~F.col("stored_final").eqNullSafe(F.col("current_final"))
               | ~F.col("stored_status").eqNullSafe(F.col("current_status")))
    return j.filter(differs).select("id", "stored_base", "current_base", "stored_final", "current_final",
                                    "stored_status", "current_status")


def served_risk_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored risk rows whose score or level disagrees with the current export."""
    inputs = inputs_for(spark, folder)
    stored = inputs.tables.read("risk_served").select(
        "id", F.col("Risk_Score").alias("stored_score"), F.col("Risk_Level").alias("stored_level"))
    current = inputs.rated.select(
        "id", F.col("Risk_Score").alias("current_score"), F.col("Risk_Level").alias("current_level"))
    j = stored.join(current, "id")
    differs = (~F.col("stored_score").eqNullSafe(F.col("current_score"))
               | ~F.col("stored_level").eqNullSafe(F.col("current_level")))
    return j.filter(differs).select("id", "stored_score", "current_score", "stored_level", "current_level")


def served_claims_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored claim totals that differ from the current exports' totals."""
    inputs = inputs_for(spark, folder)
    stored = inputs.tables.read("claim_totals_served").select(
        "customer_id", F.col("Total_Claim_Amount").alias("stored_total"))
    current = inputs.claim_totals.select("customer_id", F.col("Total_Claim_Amount").alias("current_total"))
    j = stored.join(current, "customer_id")
    return (j.filter(~F.col("stored_total").eqNullSafe(F.col("current_total")))
            .select("customer_id", "stored_total", "current_total",
                    (F.col("current_total") - F.col("stored_total")).cast("decimal(13,2)").alias("difference")))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage row counts of the rating and claims jobs, observed while they write."""
    tables = TableFolder(spark, folder)
    out = run_folder(spark, "stage-counts")
    rating = jobs.rating_job(spark, tables.path("policy_rows"), f"{out}/premium", f"{out}/risk", f"{out}/rated")
    claims = jobs.claims_job(spark, tables.path("policy_rows"), tables.branch_paths(), f"{out}/claims")
    counts = {**rating.counts, **claims.counts}
    order = ["policies_cleaned", "premium_rows", "risk_rows", "claims_cleaned", "claims_valid", "claim_customers"]
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "stage string, row_count bigint")


def approx_distinct_claimants_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per branch export, over all its rows."""
    from claimwise.operators.sketches import approx_distinct
    tagged = inputs_for(spark, folder).tagged_claims
    return approx_distinct(tagged, "source_table", "customer_id", "distinct_customers").withColumnRenamed(
        "source_table", "table_name")


def approx_claim_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of valid claim amounts, from a quantile sketch."""
    from claimwise.operators.sketches import approx_quantiles
    return approx_quantiles(inputs_for(spark, folder).valid_claims, "claim_amount", [0.5, 0.9, 0.99])


def approx_heavy_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of valid claims, with their share.

    Claims are counted per customer before validation (map-side combined), so
    a fleet customer never concentrates rows in one task.
    """
    from claimwise.operators.sketches import heavy_keys
    inputs = inputs_for(spark, folder)
    counts = claim_ops.per_customer(inputs.clean_claims, inputs.policy_ids, n=F.count(F.lit(1)))
    return heavy_keys(counts, "customer_id", 0.01)


def claims_by_region_and_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Valid claims per region and risk level of the claimant's cleaned policy.

    Claims are first totalled per customer, so the join to policies is one row
    per customer on both sides; customers without a cleaned policy drop out.
    """
    inputs = inputs_for(spark, folder)
    policies = inputs.clean_policies.select("id", "Region_Code", risk_level(risk_score()).alias("Risk_Level"))
    totals = inputs.claim_totals.withColumnRenamed("customer_id", "id")
    joined = totals.join(policies, "id")
    return joined.groupBy("Region_Code", "Risk_Level").agg(
        F.sum("claim_count").alias("claim_count"),
        F.sum("Total_Claim_Amount").cast(SUM_TYPE).alias("total_amount"),
        F.count(F.lit(1)).alias("customer_count"))


def loss_ratio_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed amounts against final premiums per policy sales channel."""
    inputs = inputs_for(spark, folder)
    premiums = inputs.clean_policies.select(
        "id", "Policy_Sales_Channel",
        final_premium(F.col("Annual_Premium").cast(MONEY), adjustment_rate()).alias("Final_Premium"))
    totals = inputs.claim_totals.select(F.col("customer_id").alias("id"), "Total_Claim_Amount")
    joined = premiums.join(totals, "id", "left")
    agg = joined.groupBy("Policy_Sales_Channel").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("Final_Premium").cast(SUM_TYPE).alias("premium_total"),
        F.sum(F.coalesce(F.col("Total_Claim_Amount"), F.lit(0).cast(MONEY))).cast(SUM_TYPE).alias("claims_total"))
    ratio = F.when(F.col("premium_total") != 0,
                   F.col("claims_total").cast("double") / F.col("premium_total").cast("double"))
    return agg.withColumn("loss_ratio", ratio)


def refiling_amount_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Claims filed in two or more branch files whose amounts disagree, with the spread.

    One row per exact claim id present in several files and carrying at least
    two distinct non-null amounts: the lowest and highest amount, their gap,
    and how many rows carry the id. Largest gaps first is the natural review
    order; the rows themselves are unordered.
    """
    tagged = inputs_for(spark, folder).tagged_claims.filter(F.col("claim_id").isNotNull())
    amount = F.when(~F.isnan("claim_amount"), F.col("claim_amount")).cast(MONEY)
    grouped = tagged.groupBy("claim_id").agg(
        F.countDistinct("source_table").cast("int").alias("table_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount"))
    return (grouped.filter((F.col("table_count") >= 2) & (F.col("min_amount") < F.col("max_amount")))
            .select("claim_id", "table_count", "row_count", "min_amount", "max_amount",
                    (F.col("max_amount") - F.col("min_amount")).cast("decimal(13,2)").alias("amount_gap")))


def possible_double_claims(spark: SparkSession, folder) -> DataFrame:
    """Valid claims that look like one loss claimed twice: same customer, day and amount, several ids."""
    inputs = inputs_for(spark, folder)
    return claim_ops.double_claims(inputs.clean_claims, inputs.policy_ids)


def standard_claims(spark: SparkSession, folder) -> DataFrame:
    """The branch exports as one claims table with real dates and uniform names, written for other jobs."""
    table = claim_ops.standard_claims(inputs_for(spark, folder).tagged_claims)
    path = f"{run_folder(spark, 'standard-claims')}/claims"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def active_claimants(spark: SparkSession, folder) -> DataFrame:
    """Distinct customers who claimed in the last 7, 30 and 365 days, from one stored sketch per day."""
    inputs = inputs_for(spark, folder)
    path = f"{run_folder(spark, 'active-claimants')}/daily"
    active.daily_claimants(inputs.clean_claims, inputs.policy_ids).write.parquet(path)
    return active.recent_claimants(spark.read.parquet(path))
