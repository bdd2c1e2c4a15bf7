"""Named queries over the policy export. Each takes (spark, table folder); those built on the
shared frames also accept prepared `Inputs` in place of the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.missing import nan_to_null
from claimwise.operators import policies as policy_ops
from claimwise.operators.quality import missing_columns
from claimwise.operators.rating import (
    adjustment_rate, final_premium, premium_status, premium_subtotals, risk_level, risk_score,
)
from claimwise.plans import jobs
from claimwise.plans.inputs import Inputs, inputs_for
from claimwise.schemas import (
    CLAIM_REQUIRED, POLICY_REQUIRED, PREMIUM_OUTPUT, PREMIUM_SCHEMA, RISK_SCHEMA,
)
from claimwise.settings import run_folder
from claimwise.sources.csv_files import read_parts
from claimwise.sources.tables import TableFolder

# Category values the exact rating rules recognise.
RECOGNISED_VALUES = {
    "Vehicle_Age": ["< 1 Year", "1-2 Year", "> 2 Years"],
    "Vehicle_Damage": ["Yes", "No"],
}


def clean_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Complete policy rows, one per id, chosen deterministically."""
    return inputs_for(spark, folder).clean_policies


def policy_drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Policy rows whose six required fields are present, before deduplication."""
    return policy_ops.complete_policies(inputs_for(spark, folder).raw_policies)


def policy_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null policy ids, cleaned or not."""
    return inputs_for(spark, folder).policy_ids


def dropped_policy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned policies and, next to them, every discarded row with its reason."""
    inputs = inputs_for(spark, folder)
    out = run_folder(spark, "policy-cleaning")
    inputs.clean_policies.write.parquet(f"{out}/cleaned")
    policy_ops.dropped_policies(inputs.raw_policies).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table, required column) that the table lacks; names only."""
    tables = TableFolder(spark, folder)
    missing = [("policy_rows", c) for c in missing_columns(tables.policies(), POLICY_REQUIRED)]
    for name, df in tables.branches().items():
        missing += [(name, c) for c in missing_columns(df, CLAIM_REQUIRED)]
    return spark.createDataFrame(missing, "table_name string, missing_column string")


def premium_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the premium job into a fresh folder and return the written rows."""
    out = run_folder(spark, "premium")
    jobs.premium_job(spark, TableFolder(spark, folder).path("policy_rows"), out)
    return read_parts(spark, out, PREMIUM_SCHEMA)


def risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the risk job into a fresh folder and return the written rows."""
    out = run_folder(spark, "risk")
    jobs.risk_job(spark, TableFolder(spark, folder).path("policy_rows"), out)
    return read_parts(spark, out, RISK_SCHEMA)


def rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price and score from one cleaning; return the rated rows both results came from."""
    out = run_folder(spark, "rating")
    report = jobs.rating_job(spark, TableFolder(spark, folder).path("policy_rows"),
                             f"{out}/premium", f"{out}/risk", f"{out}/rated")
    return spark.read.parquet(report.outputs["rated"])


def premium_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned policy's total surcharge rate."""
    return inputs_for(spark, folder).clean_policies.select("id", adjustment_rate().alias("Adjustment_Percentage"))


def _premium(inputs: Inputs) -> DataFrame:
    return inputs.rated.select(*PREMIUM_OUTPUT)


def premium_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten premium rows with the smallest ids, in id order."""
    return _premium(inputs_for(spark, folder)).orderBy("id").limit(10)


def _ranked_top(df: DataFrame, n: int, order) -> DataFrame:
    """First n rows in `order` with a gapless rank; only n rows reach the window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 policies with the highest final premium, ranked."""
    ranked = _ranked_top(_premium(inputs_for(spark, folder)), 100, [F.col("Final_Premium").desc(), F.col("id").asc()])
    return ranked.select("rank", *PREMIUM_OUTPUT)


def risk_premium_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned policies counted by risk level and premium status."""
    return (inputs_for(spark, folder).rated.groupBy("Risk_Level", "Premium_Status")
            .agg(F.count(F.lit(1)).alias("policy_count")))


def risk_level_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Policies per region and risk level, with their mean score."""
    inputs = inputs_for(spark, folder)
    scored = inputs.clean_policies.select("Region_Code", risk_score().alias("Risk_Score"))
    scored = scored.withColumn("Risk_Level", risk_level(F.col("Risk_Score")))
    return (scored.groupBy("Region_Code", "Risk_Level")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.avg(F.col("Risk_Score").cast("double")).alias("avg_risk_score")))


def premium_by_vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    """Final premium profile per recorded vehicle age value."""
    clean = inputs_for(spark, folder).clean_policies
    priced = clean.select("Vehicle_Age", final_premium(F.col("Annual_Premium"), adjustment_rate()).alias("Final_Premium"))
    return (priced.groupBy("Vehicle_Age")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.avg("Final_Premium").cast("double").alias("avg_final_premium"),
                 F.max("Final_Premium").alias("max_final_premium"),
                 F.count(F.when(premium_status(F.col("Final_Premium")) == "High", 1)).alias("high_count")))


def nonstandard_policy_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values outside the recognised lists, with their row counts."""
    raw = inputs_for(spark, folder).raw_policies
    parts = []
    for column, allowed in RECOGNISED_VALUES.items():
        parts.append(raw.select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
                     .filter(F.col("value").isNotNull() & ~F.col("value").isin(allowed)))
    stacked = parts[0].unionByName(parts[1])
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def policy_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: nulls (NaN included), distinct values, rows; plus repeated ids.

    The table is unpivoted to (column, value) pairs and counted per pair, so
    low-cardinality columns collapse map-side; a second aggregate per column
    derives every figure from those counts.
    """
    raw = TableFolder(spark, folder).policies()
    cols = raw.columns
    # Adding 0.0 makes -0.0 and 0.0 one value.
    floating = {c for c, kind in raw.dtypes if kind in ("double", "float")}
    as_text = raw.select(*[(nan_to_null(raw, c) + 0.0 if c in floating else nan_to_null(raw, c)).cast("string").alias(c)
                           for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = pairs.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("n").alias("row_count"),
        F.sum(F.when((F.col("column_name") == "id") & F.col("value").isNotNull() & (F.col("n") > 1), 1)
              .otherwise(0)).alias("_repeated"),
    )
    repeated = F.max("_repeated").over(Window.partitionBy())
    return per_column.select(
        "column_name", F.col("null_count").cast("bigint"), F.col("distinct_count").cast("bigint"),
        F.col("row_count").cast("bigint"), repeated.cast("bigint").alias("repeated_ids"))


def approx_premium_quantiles_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Final premium quartiles within each risk level, from quantile sketches."""
    from claimwise.operators.sketches import approx_quantiles
    rated = inputs_for(spark, folder).rated
    return approx_quantiles(rated, "Final_Premium", [0.25, 0.5, 0.75], group="Risk_Level")


def response_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-fitted cross-sell response scores for every cleaned policy; the model is saved."""
    from claimwise.operators.propensity import cross_fitted_scores
    out = run_folder(spark, "propensity")
    scores = cross_fitted_scores(inputs_for(spark, folder).clean_policies, f"{out}/models")
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def premium_summary(spark: SparkSession, folder) -> DataFrame:
    """Final premiums by region, vehicle age and sales channel, with every subtotal."""
    return premium_subtotals(inputs_for(spark, folder).clean_policies,
                             ["Region_Code", "Vehicle_Age", "Policy_Sales_Channel"])
