"""Claims that follow soon after a new or changed policy, kept current while both topics stream in.

No message may be left out for coming late, so nothing is ever closed: the
state of both streams is one row per claim (its first arrival) and one per
policy version (its first delivery), kept in changelog folders. After a batch
only the customers it touched are looked at again. Their rows replace those of
earlier batches, so the output is current after every batch of either topic.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.messages import decode_messages
from claimwise.functions.typing import empty_to_null, strict_cast
from claimwise.operators.skew import salted_join
from claimwise.schemas import CLAIM_COLUMNS, POLICY_COLUMNS
from claimwise.streaming import changelog
from claimwise.streaming.runner import run_available, state_partitions

DAY = 86_400_000_000  # microseconds
PLACE = ("timestamp", "partition", "offset")
# The key of each side, and the field that names its customer.
SIDES = {"claims": ("claim_id", "customer_id"), "versions": ("digest", "id")}
FIRST = "struct<timestamp:timestamp,partition:int,offset:bigint,customer_id:bigint>"


def claims_after(claims: DataFrame, versions: DataFrame, days: int, bucket_days: int = 5) -> DataFrame:
    """Claims at most `days` after a policy version of their customer, from the first arrivals of both.

    Both sides meet by customer and a few days, so one customer's claims are spread over many tasks."""
    def bucket(micros):
        return F.floor(micros / (bucket_days * DAY))

    at = F.unix_micros("timestamp")
    c = claims.select("claim_id", "customer_id", F.col("timestamp").alias("claim_timestamp"), bucket(at).alias("bucket"))
    v = versions.select("customer_id", F.col("partition").alias("policy_partition"), F.col("offset").alias("policy_offset"),
                        F.col("timestamp").alias("policy_timestamp"),
                        F.explode(F.sequence(bucket(at), bucket(at + days * DAY))).alias("bucket"))
    since = F.unix_micros("claim_timestamp") - F.unix_micros("policy_timestamp")
    return c.join(v, ["customer_id", "bucket"]).filter(since.between(0, days * DAY)).drop("bucket")


class PolicyChangeReview:
    """The review output under one folder, and the two streams that feed it."""

    def __init__(self, spark: SparkSession, work: str, days: int = 30):
        self.spark, self.work, self.days = spark, work, days
        for side, (key, _) in SIDES.items():  # so that either topic can come first
            empty = spark.createDataFrame([], f"{key} string, first {FIRST}")
            empty.write.mode("ignore").parquet(f"{work}/{side}/batch=-1")

    def read_claims(self, messages: DataFrame) -> None:
        """Take in what the claims topic holds; a claim counts through its first arrival."""
        fields = decode_messages(messages, CLAIM_COLUMNS, True, PLACE).filter("claim_id != ''")
        self._follow("claims", fields)

    def read_policies(self, messages: DataFrame) -> None:
        """Take in what the policy topic holds; messages with the same text are one version."""
        text = messages.withColumn("digest", F.sha2("value", 256))
        self._follow("versions", decode_messages(text, POLICY_COLUMNS, False, (*PLACE, "digest")))

    def _follow(self, side: str, fields: DataFrame) -> None:
        key, customer = SIDES[side]
        customer_id = strict_cast(empty_to_null(F.col(customer)), "bigint", customer).alias("customer_id")
        first = F.min(F.struct(*PLACE, customer_id)).alias("first")
        write_changes = changelog.write_batch(f"{self.work}/{side}")

        def publish(batch: DataFrame, batch_id: int) -> None:
            write_changes(batch, batch_id)
            self._update(side, batch_id)

        run_available(self.spark, lambda trigger: trigger(
            fields.groupBy(key).agg(first).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{self.work}/progress-{side}")).start(), state_partitions(self.spark))

    def _state(self, side: str) -> DataFrame:
        key = SIDES[side][0]
        return changelog.latest(self.spark, f"{self.work}/{side}", [key]).select(key, "first.*")

    def _update(self, side: str, batch_id: int) -> None:
        """Look again at the customers of a batch, and at those its claims were counted for before."""
        key = SIDES[side][0]
        history = self.spark.read.parquet(f"{self.work}/{side}")
        touched = (history.join(history.filter(F.col("batch") == batch_id).select(key), key, "left_semi")
                   .select("first.customer_id").filter("customer_id IS NOT NULL").distinct())
        number, place = F.lit(time.time_ns()).alias("update"), f"topic={side}/batch={batch_id}"
        touched.select("customer_id", number).write.mode("overwrite").parquet(f"{self.work}/touched/{place}")
        touched = self.spark.read.parquet(f"{self.work}/touched/{place}")
        claims, versions = [salted_join(self._state(s), touched, "customer_id", "inner") for s in SIDES]
        rows = claims_after(claims, versions, self.days).select("*", number)
        rows.write.mode("overwrite").parquet(f"{self.work}/review/{place}")

    def rows(self) -> DataFrame:
        """The current review rows: each customer's from the last update that touched it."""
        last = (self.spark.read.parquet(f"{self.work}/touched").groupBy("customer_id")
                .agg(F.max("update").alias("last")))
        rows = self.spark.read.parquet(f"{self.work}/review")
        return salted_join(rows, last, "customer_id", "inner").filter("update = last").select(
            "claim_id", "customer_id", "claim_timestamp", "policy_partition", "policy_offset", "policy_timestamp")
