"""Streaming jobs over the claims and policy topics.

Each job reads a topic as a stream, keeps what it must across batches in
Spark's checkpointed state or in its output folder, and runs until the data
present at start is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import iso_date, utc_date
from claimwise.functions.messages import decode_messages
from claimwise.functions.missing import any_missing
from claimwise.functions.typing import empty_to_null, money, strict_cast, typed_claim_columns, typed_policy_columns
from claimwise.operators import claims as claim_ops
from claimwise.operators.asof import with_version_as_of
from claimwise.operators.bursts import claim_bursts
from claimwise.operators.rating import adjustment_rate, final_premium, premium_status, risk_level, risk_score
from claimwise.operators.skew import salted_join
from claimwise.schemas import CLAIM_COLUMNS, CLAIM_ORDER, MONEY, POLICY_COLUMNS, POLICY_REQUIRED
from claimwise.streaming import changelog
from claimwise.streaming.runner import StreamReport, run_available, state_partitions


def _fields(messages: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Messages with their decoded text fields next to topic, partition, offset, timestamp."""
    return decode_messages(messages, columns, strict, keep=("topic", "partition", "offset", "timestamp"))


def append_to(spark: SparkSession, rows: DataFrame, path: str, checkpoint: str,
              partitions: int | None = None) -> StreamReport:
    """Append a stream to a Parquet folder with exactly-once commits."""
    return run_available(spark, lambda trigger: trigger(
        rows.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint)).start(), partitions)


def late_arrivals(messages: DataFrame, max_days: int = 30) -> DataFrame:
    """Messages whose UTC arrival date is more than `max_days` after an ISO claim date."""
    f = _fields(messages, CLAIM_COLUMNS)
    claim_date = iso_date(F.col("claim_date"))
    days = F.datediff(utc_date(F.col("timestamp")), claim_date)
    return (f.select("partition", "offset", "claim_id", claim_date.alias("claim_date"),
                     F.col("timestamp").alias("arrival"), days.cast("int").alias("days_late"))
            .filter(F.col("claim_date").isNotNull() & (F.col("days_late") > F.lit(max_days))))


def score_policy_messages(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Each complete policy message priced and scored on its own values (no dedup), after its columns `keep`."""
    f = _fields(messages, POLICY_COLUMNS)
    typed = f.select(*keep, *typed_policy_columns(POLICY_COLUMNS))
    complete = typed.filter(~any_missing(typed, POLICY_REQUIRED))
    final = final_premium(F.col("Annual_Premium").cast(MONEY), adjustment_rate())
    scored = complete.select(*keep, "id", final.alias("Final_Premium"),
                             risk_score().alias("Risk_Score"))
    return scored.select(*keep, "id", "Final_Premium",
                         premium_status(F.col("Final_Premium")).alias("Premium_Status"),
                         "Risk_Score", risk_level(F.col("Risk_Score")).alias("Risk_Level"))


def typed_policy_messages(messages: DataFrame) -> DataFrame:
    """Policy messages typed as loaded, next to timestamp, partition and offset."""
    f = _fields(messages, POLICY_COLUMNS)
    return f.select("timestamp", "partition", "offset", *typed_policy_columns(POLICY_COLUMNS))


def first_claims(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Each claim once, through its first arrival: first_timestamp and the message's text fields.

    Spark's state keeps the first arrival of every claim id, so a redelivery changes nothing and a message that
    is handled late still takes its place."""
    fields = [c for c in CLAIM_COLUMNS if c != "claim_id"]
    f = _fields(messages, CLAIM_COLUMNS, strict=True).filter(F.col("claim_id") != "")
    first = F.min(F.struct("timestamp", "partition", "offset", *fields)).alias("first")
    changelog.run_aggregate(spark, f.groupBy("claim_id"), [first], f"{work}/changes", f"{work}/progress")
    cur = changelog.latest(spark, f"{work}/changes", ["claim_id"])
    return cur.select("claim_id", F.col("first.timestamp").alias("first_timestamp"), *[f"first.{c}" for c in fields])


def bursts(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Bursts of claims per customer over all first arrivals so far."""
    customer = strict_cast(empty_to_null(F.col("customer_id")), "bigint", "customer_id")
    amount = money(empty_to_null(F.col("claim_amount")), "claim_amount")
    return claim_bursts(first_claims(spark, messages, work).select(
        customer.alias("customer_id"), "first_timestamp", amount.alias("amount")))


def claims_with_policy(spark: SparkSession, claims: DataFrame, policies: DataFrame, work: str) -> DataFrame:
    """Each claim message with the premium and risk of its customer's policy as it stood when the claim arrived.

    Both topics are appended to tables under `work` as they stream in, and the join reads the tables. So a policy
    message that is handled late still counts from its own timestamp on, whichever topic is read first."""
    typed = _fields(claims, CLAIM_COLUMNS, strict=True).select(
        "partition", "offset", "timestamp", "claim_id",
        strict_cast(empty_to_null(F.col("customer_id")), "bigint", "customer_id").alias("customer_id"))
    scored = score_policy_messages(policies, ("partition", "offset", "timestamp"))
    append_to(spark, typed, f"{work}/claims", f"{work}/progress-claims")
    append_to(spark, scored, f"{work}/versions", f"{work}/progress-versions")
    versions = spark.read.schema(scored.schema).parquet(f"{work}/versions").withColumnRenamed("id", "customer_id")
    joined = with_version_as_of(spark.read.schema(typed.schema).parquet(f"{work}/claims"), versions, "customer_id",
                                "timestamp", ["partition", "offset"])
    return joined.select("partition", "offset", "claim_id", "customer_id",
                         F.col("version.timestamp").alias("policy_timestamp"), "version.Final_Premium",
                         "version.Premium_Status", "version.Risk_Score", "version.Risk_Level")


def typed_claim_messages(messages: DataFrame) -> DataFrame:
    """Claim messages decoded strictly and typed; empty text is null."""
    f = _fields(messages, CLAIM_COLUMNS, strict=True)
    return f.select("topic", "partition", "offset", "timestamp", *typed_claim_columns())


def current_winners(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen copy of every claim id so far, from the winners changelog."""
    w = changelog.latest(spark, folder, ["claim_id"])
    return w.select("claim_id", *[F.col(f"best.{c}").alias(c) for c in CLAIM_ORDER])


def totals_from_winners(winners: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """Claim totals of known customers over the chosen claims."""
    return claim_ops.claim_totals(winners, policy_ids).select("customer_id", "Total_Claim_Amount")


def stream_claim_totals(spark: SparkSession, messages: DataFrame, policy_ids: DataFrame, work: str) -> DataFrame:
    """Per-customer totals kept current as claim messages arrive.

    Claim choices live in Spark's state store; after each batch the totals are
    republished from the current choices to `<work>/totals`.
    """
    winners_folder = f"{work}/winners"
    typed = typed_claim_messages(messages).select(*CLAIM_COLUMNS)
    complete = claim_ops.complete_claims(typed)
    best = F.min(F.struct(*[F.col(c) for c in CLAIM_ORDER])).alias("best")
    result = complete.groupBy("claim_id").agg(best)
    write_changes = changelog.write_batch(winners_folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        totals = totals_from_winners(current_winners(spark, winners_folder), policy_ids)
        totals.write.mode("overwrite").parquet(f"{work}/totals")

    run_available(spark, lambda trigger: trigger(
        result.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", f"{work}/progress")).start(), state_partitions(spark))
    return spark.read.parquet(f"{work}/totals")


def dedup_claims(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """First arrival (timestamp, then partition, then offset) and copy count per claim_id."""
    f = _fields(messages, ["claim_id"]).filter(F.col("claim_id") != "")
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    changelog.run_aggregate(spark, f.groupBy("claim_id"), [first, F.count(F.lit(1)).alias("copies")],
                            f"{work}/changes", f"{work}/progress")
    cur = changelog.latest(spark, f"{work}/changes", ["claim_id"])
    return cur.select("claim_id", F.col("first.partition").alias("first_partition"),
                      F.col("first.offset").alias("first_offset"),
                      F.col("first.timestamp").alias("first_timestamp"), "copies")


def daily_windows(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Messages and amounts per UTC day of arrival; late and early messages all count."""
    f = _fields(messages, ["claim_amount"])
    amount = money(empty_to_null(F.col("claim_amount")), "claim_amount")
    rows = f.select(F.window("timestamp", "1 day").alias("w"), amount.alias("amount"))
    changelog.run_aggregate(spark, rows.groupBy("w"),
                            [F.count(F.lit(1)).alias("message_count"), F.sum("amount").alias("amount_total")],
                            f"{work}/changes", f"{work}/progress")
    cur = changelog.latest(spark, f"{work}/changes", ["w"])
    return cur.select(F.col("w.start").alias("window_start"), "message_count",
                      F.coalesce(F.col("amount_total"), F.lit(0)).cast("decimal(22,2)").alias("amount_total"))


def watermarked_windows(spark: SparkSession, messages: DataFrame, work: str, lateness: str = "2 days") -> DataFrame:
    """Daily counts emitted once the watermark passes a window's end.

    Messages whose timestamp is older than the watermark (the latest arrival
    seen minus `lateness`) when their batch runs are dropped; windows still
    open when the data runs out stay unreported until later data closes them.
    """
    f = _fields(messages, ["claim_amount"])
    amount = money(empty_to_null(F.col("claim_amount")), "claim_amount")
    rows = (f.select("timestamp", amount.alias("amount")).withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("message_count"), F.sum("amount").alias("amount_total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "message_count",
                    F.coalesce(F.col("amount_total"), F.lit(0)).cast("decimal(22,2)").alias("amount_total")))
    append_to(spark, rows, f"{work}/windows", f"{work}/progress", state_partitions(spark))
    return spark.read.parquet(f"{work}/windows")


def orphan_alerts(spark: SparkSession, messages: DataFrame, policy_ids: DataFrame, work: str) -> DataFrame:
    """Append, per batch, messages whose customer_id names no policy."""
    f = _fields(messages, ["claim_id", "customer_id"]).filter(F.col("customer_id") != "")
    typed = f.select("partition", "offset", "claim_id",
                     strict_cast(F.col("customer_id"), "bigint", "customer_id").alias("customer_id"))
    known = claim_ops.customer_ids(policy_ids)

    def flag(batch: DataFrame, batch_id: int) -> None:
        orphans = salted_join(batch, known, "customer_id", "left_anti")
        orphans.write.mode("overwrite").parquet(f"{work}/alerts/batch={batch_id}")

    run_available(spark, lambda trigger: trigger(
        typed.writeStream.foreachBatch(flag).option("checkpointLocation", f"{work}/progress")).start())
    return spark.read.parquet(f"{work}/alerts").select("partition", "offset", "claim_id", "customer_id")


def redeliveries(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Values seen two or more times per topic, with copies and the first timestamp."""
    grouped = messages.groupBy("topic", "value")
    changelog.run_aggregate(spark, grouped, [F.count(F.lit(1)).alias("copies"),
                                             F.min("timestamp").alias("first_timestamp")],
                            f"{work}/changes", f"{work}/progress")
    return changelog.latest(spark, f"{work}/changes", ["topic", "value"]).filter(F.col("copies") >= 2)
