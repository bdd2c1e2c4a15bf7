"""Named queries that move rows through the policy and claims topics.

Topic dumps in the table folder (`policy_messages`, `claim_messages`) are read
as topics; published and mirrored topics, landed raw folders and stream
progress live in a fresh run folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.messages import encode_row
from claimwise.functions.typing import typed_claim_columns, typed_policy_columns
from claimwise.operators import claims as claim_ops
from claimwise.operators import policies as policy_ops
from claimwise.operators.claims import stack_branches
from claimwise.operators.rating import price_premiums
from claimwise.plans.inputs import inputs_for
from claimwise.schemas import (
    CLAIM_COLUMNS, CLAIMS_OUTPUT, CLAIMS_SCHEMA, CLAIMS_TOPIC, POLICY_COLUMNS, POLICY_TOPIC, PREMIUM_OUTPUT,
    PREMIUM_SCHEMA,
)
from claimwise.settings import run_folder
from claimwise.sources.csv_files import read_parts, write_csv
from claimwise.sources.tables import TableFolder
from claimwise.sources.topics import FolderTopic, dump_topic
from claimwise.streaming import drain as drains

BATCH_MESSAGES = 1000
# Bounded drains run in so many lanes: a small batch takes longer to plan and record than to land.
DRAIN_LANES = 8


def policy_topic(folder: str) -> FolderTopic:
    return dump_topic(folder, "policy_messages", POLICY_TOPIC)


def claims_topic(folder: str) -> FolderTopic:
    return dump_topic(folder, "claim_messages", CLAIMS_TOPIC)


def publish_rows(rows: DataFrame, columns: list[str], topic) -> int:
    """Publish one JSON message per row (no cleaning); returns the number sent."""
    from pyspark.sql import Observation
    obs = Observation("published")
    messages = rows.select(encode_row(rows, columns).alias("value")).observe(obs, F.count(F.lit(1)).alias("n"))
    topic.publish(messages)
    return int(obs.get["n"])


def publish_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Every policy export row as one message on the policy topic."""
    topic = FolderTopic(f"{run_folder(spark, 'policy-topic')}/log", POLICY_TOPIC)
    raw = TableFolder(spark, folder).policies()
    publish_rows(raw.select(*POLICY_COLUMNS), POLICY_COLUMNS, topic)
    return topic.read(spark).select("topic", "value")


def publish_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch export row, repeats included, as one message on the claims topic."""
    topic = FolderTopic(f"{run_folder(spark, 'claims-topic')}/log", CLAIMS_TOPIC)
    stacked = stack_branches(TableFolder(spark, folder).branches())
    publish_rows(stacked, CLAIM_COLUMNS, topic)
    return topic.read(spark).select("topic", "value")


def land_policies(spark: SparkSession, topic, work: str, max_messages: int | None = None):
    raw = f"{work}/raw-policies"
    report = drains.drain_policies(spark, topic, raw, f"{work}/progress-policies", max_messages)
    return raw, report


def land_claims(spark: SparkSession, topic, work: str, max_messages: int | None = None):
    raw = f"{work}/raw-claims"
    report = drains.drain_claims(spark, topic, raw, f"{work}/progress-claims", max_messages)
    return raw, report


def drain_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Land the policy topic as raw text rows and return them."""
    raw, _ = land_policies(spark, policy_topic(folder), run_folder(spark, "drain-policies"))
    return drains.read_landed(spark, raw, POLICY_COLUMNS)


def drain_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Land the claims topic as raw text rows (strict keys) and return them."""
    raw, _ = land_claims(spark, claims_topic(folder), run_folder(spark, "drain-claims"))
    return drains.read_landed(spark, raw, CLAIM_COLUMNS)


def drain_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a bounded claims drain after its first batch, restart it, return the landed rows."""
    work = run_folder(spark, "drain-resume")
    topic = FolderTopic(f"{work}/log", CLAIMS_TOPIC, BATCH_MESSAGES, DRAIN_LANES)
    topic.mirror(claims_topic(folder).read(spark))
    raw, progress = f"{work}/raw-claims", f"{work}/progress-claims"
    drains.interrupted_drain(spark, topic, CLAIM_COLUMNS, True, raw, progress, BATCH_MESSAGES)
    drains.drain_claims(spark, topic, raw, progress, BATCH_MESSAGES)
    return drains.read_landed(spark, raw, CLAIM_COLUMNS, DRAIN_LANES)


def stream_bounded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the policy topic in batches of at most 1,000 messages; return the landed rows."""
    work = run_folder(spark, "bounded-drain")
    topic = FolderTopic(f"{work}/log", POLICY_TOPIC, BATCH_MESSAGES, DRAIN_LANES)
    topic.mirror(policy_topic(folder).read(spark))
    raw, report = land_policies(spark, topic, work, BATCH_MESSAGES)
    if any(n > BATCH_MESSAGES for n in report.batches):
        raise RuntimeError(f"a batch exceeded {BATCH_MESSAGES} messages: {report.batches}")
    return drains.read_landed(spark, raw, POLICY_COLUMNS, DRAIN_LANES)


def typed_policies(landed: DataFrame) -> DataFrame:
    """Landed policy text as typed rows; text that does not convert fails the job."""
    return landed.select(*typed_policy_columns(POLICY_COLUMNS))


def typed_claims(landed: DataFrame) -> DataFrame:
    """Landed claim text as typed rows (BIGINT customer, DECIMAL(12,2) amount)."""
    return landed.select(*typed_claim_columns())


def cast_for_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the policy topic, then convert its text into typed policy rows."""
    work = run_folder(spark, "policy-typing")
    raw, _ = land_policies(spark, policy_topic(folder), work)
    typed = typed_policies(drains.read_landed(spark, raw, POLICY_COLUMNS))
    # Written first, so that bad text yields no rows at all.
    typed.write.parquet(f"{work}/typed")
    return spark.read.schema(typed.schema).parquet(f"{work}/typed")


def premium_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Price the policies landed from the topic; write and return the premium result."""
    work = run_folder(spark, "premium-from-topic")
    raw, _ = land_policies(spark, policy_topic(folder), work)
    typed = typed_policies(drains.read_landed(spark, raw, POLICY_COLUMNS))
    premium = price_premiums(policy_ops.clean_policies(typed)).select(*PREMIUM_OUTPUT)
    write_csv(premium, f"{work}/premium")
    return read_parts(spark, f"{work}/premium", PREMIUM_SCHEMA)


def claims_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Total the claims landed from the topic per known customer; write and return them."""
    work = run_folder(spark, "claims-from-topic")
    raw, _ = land_claims(spark, claims_topic(folder), work)
    typed = typed_claims(drains.read_landed(spark, raw, CLAIM_COLUMNS))
    totals = claim_ops.claim_totals(claim_ops.clean_claims(typed), inputs_for(spark, folder).policy_ids)
    write_csv(totals.select(*CLAIMS_OUTPUT), f"{work}/claims")
    return read_parts(spark, f"{work}/claims", CLAIMS_SCHEMA)


def policy_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose topic version differs from their export version, and which fields differ."""
    work = run_folder(spark, "policy-versions")
    raw, _ = land_policies(spark, policy_topic(folder), work)
    topic_version = policy_ops.clean_policies(typed_policies(drains.read_landed(spark, raw, POLICY_COLUMNS)))
    export_version = inputs_for(spark, folder).clean_policies
    fields = [c for c in POLICY_COLUMNS if c != "id"]
    e = export_version.select("id", *[F.col(c).alias(f"e_{c}") for c in fields])
    t = topic_version.select("id", *[F.col(c).alias(f"t_{c}") for c in fields])
    joined = e.join(t, "id")
    names = F.array(*[F.when(~F.col(f"e_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in fields])
    changed = F.filter(names, lambda x: x.isNotNull())
    return (joined.select("id", changed.alias("changed_fields"),
                          F.col("e_Annual_Premium").alias("export_premium"),
                          F.col("t_Annual_Premium").alias("topic_premium"))
            .filter(F.size("changed_fields") > 0))


# Offsets per bucket when looking for out-of-order timestamps; bounds the rows
# any one window task sorts, however large a topic partition grows.
OFFSET_BUCKET = 1 << 20


def partition_summary(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: counts, offset and time ranges, out-of-order timestamps.

    A message is out of order when its timestamp is earlier than that of the
    message with the next smaller offset. Predecessors are found inside
    fixed-width offset buckets (bounded windows); the first message of a bucket
    compares with the last message of the nearest earlier bucket, taken from a
    one-row-per-bucket summary.
    """
    keyed = messages.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket)))
    in_bucket = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    local = keyed.withColumn("_prev_ts", F.lag("timestamp").over(in_bucket))
    per_bucket = local.groupBy("topic", "partition", "_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.min("timestamp").alias("t_lo"), F.max("timestamp").alias("t_hi"),
        F.min_by("timestamp", "offset").alias("first_ts"),
        F.max_by("timestamp", "offset").alias("last_ts"),
        F.count(F.when(F.col("timestamp") < F.col("_prev_ts"), 1)).alias("inside"))
    across = Window.partitionBy("topic", "partition").orderBy("_bucket")
    per_bucket = per_bucket.withColumn(
        "edge", F.when(F.col("first_ts") < F.lag("last_ts").over(across), 1).otherwise(0))
    return (per_bucket.groupBy("topic", "partition").agg(
        F.sum("n").alias("message_count"), F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
        F.min("t_lo").alias("min_timestamp"), F.max("t_hi").alias("max_timestamp"),
        (F.sum("inside") + F.sum("edge")).alias("out_of_order"))
        .select("topic", "partition", F.col("message_count").cast("bigint"), "min_offset", "max_offset",
                "min_timestamp", "max_timestamp", F.col("out_of_order").cast("bigint")))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Partition summary of both topics."""
    messages = policy_topic(folder).read(spark).unionByName(claims_topic(folder).read(spark))
    return partition_summary(messages)
