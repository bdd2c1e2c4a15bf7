"""Bringing premium, risk and claim totals up to date with what arrived on the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.typing import money
from claimwise.operators import claims as claim_ops
from claimwise.operators import policies as policy_ops
from claimwise.operators.rating import rate_policies
from claimwise.plans.inputs import inputs_for
from claimwise.plans.topic_queries import claims_topic, land_claims, land_policies, policy_topic, typed_claims
from claimwise.schemas import CLAIM_COLUMNS, POLICY_COLUMNS
from claimwise.settings import run_folder
from claimwise.streaming import drain, live


def current_policies(exported: DataFrame, arrived: DataFrame) -> DataFrame:
    """The current version of every policy, with its `source` 'topic' or 'export'.

    `exported` holds cleaned policies. `arrived` holds typed policy messages with timestamp, partition and
    offset. The newest complete message counts as a whole; a policy without one keeps its exported row. Both
    sides are grouped by id already, so joining them moves no row again."""
    complete = policy_ops.complete_policies(arrived)
    newest = F.max_by(F.struct(*POLICY_COLUMNS), F.struct("timestamp", "partition", "offset")).alias("arrived")
    topic = complete.groupBy("id").agg(newest)
    export = exported.select("id", F.struct(*POLICY_COLUMNS).alias("exported"))
    version = F.coalesce("arrived", "exported").alias("version")
    source = F.when(F.col("arrived").isNotNull(), "topic").otherwise("export").alias("source")
    return topic.join(export, "id", "full").select(version, source).select("version.*", "source")


def refreshed_policies(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Premium, risk and claim total of every current policy; the total is null without claims."""
    totals = claims.groupBy(F.col("customer_id").alias("id")).agg(
        money(F.sum("claim_amount"), "Total_Claim_Amount").alias("Total_Claim_Amount"))
    return rate_policies(policies, ("source",)).join(totals, "id", "left").select(
        "id", "source", "Base_Premium", "Final_Premium", "Premium_Status", "Risk_Score", "Risk_Level", "Total_Claim_Amount")


def refresh_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Land both topics, join what arrived with the exports, and publish one row per policy.

    The raw folders and the typed policy versions resume where the last run stopped if the work folder is kept.
    A claim counts once across all branch exports and the topic, however often it was delivered."""
    work, inputs = run_folder(spark, "refresh"), inputs_for(spark, folder)
    # Missing columns stop the run before anything is landed.
    exported, branches = inputs.clean_policies, inputs.stacked_claims
    land_policies(spark, policy_topic(folder), work)
    raw_claims, _ = land_claims(spark, claims_topic(folder), work)
    versions = live.typed_policy_messages(policy_topic(folder).read_stream(spark))
    live.append_to(spark, versions, f"{work}/policy-versions", f"{work}/progress-versions")
    arrived = spark.read.schema(versions.schema).parquet(f"{work}/policy-versions")
    landed = typed_claims(drain.read_landed(spark, raw_claims, CLAIM_COLUMNS))
    exact = claim_ops.complete_claims(branches).withColumn("claim_amount", money(F.col("claim_amount"), "claim_amount"))
    claims = claim_ops.clean_claims(exact.unionByName(landed))
    result = refreshed_policies(current_policies(exported, arrived), claims)
    result.write.mode("overwrite").parquet(f"{work}/current")
    return spark.read.schema(result.schema).parquet(f"{work}/current")
