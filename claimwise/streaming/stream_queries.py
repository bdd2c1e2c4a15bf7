"""Named streaming queries. Each takes (spark, table folder), reads a topic dump
as a stream, runs to the end of the data and returns the job's result."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import reserving
from claimwise.plans.inputs import inputs_for
from claimwise.plans.topic_queries import claims_topic, policy_topic
from claimwise.settings import run_folder
from claimwise.streaming import live, screening
from claimwise.streaming.reviews import PolicyChangeReview


def late_claim_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Claim messages that arrived more than 30 days after their claim date."""
    work = run_folder(spark, "late-claims")
    live.append_to(spark, live.late_arrivals(claims_topic(folder).read_stream(spark)),
                   f"{work}/late", f"{work}/progress")
    return spark.read.parquet(f"{work}/late")


def stream_policy_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Price and score each complete policy message as it arrives."""
    work = run_folder(spark, "policy-scoring")
    live.append_to(spark, live.score_policy_messages(policy_topic(folder).read_stream(spark)),
                   f"{work}/scored", f"{work}/progress")
    return spark.read.parquet(f"{work}/scored")


def stream_claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer claim totals kept current while claim messages stream in."""
    work = run_folder(spark, "claim-totals-stream")
    return live.stream_claim_totals(spark, claims_topic(folder).read_stream(spark),
                                    inputs_for(spark, folder).policy_ids, work)


def stream_dedup_claims(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival and copy count of every claim id on the claims topic."""
    work = run_folder(spark, "claim-dedup-stream")
    return live.dedup_claims(spark, claims_topic(folder).read_stream(spark), work)


def stream_claims_daily_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Claim messages and amounts per UTC day of arrival."""
    work = run_folder(spark, "claim-daily-windows")
    return live.daily_windows(spark, claims_topic(folder).read_stream(spark), work)


def stream_claims_watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily claim windows closed by a watermark.

    The stored topic is read as one batch: split by file, one partition's file
    would move the watermark past the punctual messages of the others."""
    work = run_folder(spark, "claim-watermarked-windows")
    return live.watermarked_windows(spark, claims_topic(folder).read_stream(spark), work)


def stream_orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for claim messages whose customer is not a policy of the export."""
    work = run_folder(spark, "orphan-alerts")
    return live.orphan_alerts(spark, claims_topic(folder).read_stream(spark), inputs_for(spark, folder).policy_ids,
                              work)


def message_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once on either topic."""
    work = run_folder(spark, "redeliveries")
    both = policy_topic(folder).read_stream(spark).unionByName(claims_topic(folder).read_stream(spark))
    return live.redeliveries(spark, both, work)


def claims_with_policy_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim message with the premium and risk its customer's policy had when it arrived."""
    work = run_folder(spark, "claims-with-policy")
    return live.claims_with_policy(spark, claims_topic(folder).read_stream(spark),
                                   policy_topic(folder).read_stream(spark), work)


def claim_reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How the reported amount of each claim month grows with the months until claims arrive."""
    work = run_folder(spark, "reporting-delays")
    return reserving.reporting_delays(live.first_claims(spark, claims_topic(folder).read_stream(spark), work))


def claim_reserves(spark: SparkSession, folder: str, valuation: datetime.date = datetime.date(2024, 12, 1)) -> DataFrame:
    """Expected final cost of each claim month as seen at the end of the valuation month."""
    return reserving.claim_reserves(claim_reporting_delays(spark, folder), valuation)


def claim_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more claims of one customer that each arrived within 7 days of the one before."""
    return live.bursts(spark, claims_topic(folder).read_stream(spark), run_folder(spark, "claim-bursts"))


def claims_after_policy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Claims that arrived within 30 days of a new or changed version of their customer's policy."""
    review = PolicyChangeReview(spark, run_folder(spark, "policy-changes"))
    review.read_policies(policy_topic(folder).read_stream(spark))
    review.read_claims(claims_topic(folder).read_stream(spark))
    return review.rows()


def screen_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Land both topics as typed rows; return the messages that can't be used, each with its reason."""
    work = run_folder(spark, "screening")
    quarantined = []
    for name, topic, rules in (("policies", policy_topic(folder), screening.POLICY_RULES),
                               ("claims", claims_topic(folder), screening.CLAIM_RULES)):
        screening.screen_topic(spark, topic, rules, f"{work}/{name}", f"{work}/quarantine-{name}", f"{work}/progress-{name}")
        quarantined.append(screening.read_quarantine(spark, f"{work}/quarantine-{name}"))
    return quarantined[0].unionByName(quarantined[1]).select("topic", "partition", "offset", "reason", "value")
