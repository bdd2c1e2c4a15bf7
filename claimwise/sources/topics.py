"""Message topics: a Kafka topic, or a folder of Parquet log segments.

Both expose what a Kafka reader sees (topic, partition, offset, timestamp and
the value as text), so drains and stream jobs do not depend on the transport.
`KafkaTopic` needs the Spark Kafka connector on the cluster. `FolderTopic`
keeps the log as Parquet files under one folder and streams them with Spark's
file source; it also reads a topic dump stored as a single Parquet file.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()


@dataclass
class KafkaTopic:
    """A Kafka topic; messages have no key and a UTF-8 JSON value."""
    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", self.name).options(**self.options).save())

    def _reader(self, spark: SparkSession, streaming: bool):
        r = spark.readStream if streaming else spark.read
        return (r.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", self.name).option("startingOffsets", "earliest").options(**self.options))

    def read_stream(self, spark: SparkSession, max_messages: int | None = None) -> DataFrame:
        r = self._reader(spark, True)
        if max_messages:
            r = r.option("maxOffsetsPerTrigger", str(max_messages))
        return r.load().select(*[F.col(c).cast("string") if c == "value" else F.col(c) for c in MESSAGE_COLUMNS])

    def read(self, spark: SparkSession) -> DataFrame:
        return (self._reader(spark, False).option("endingOffsets", "latest").load()
                .select(*[F.col(c).cast("string") if c == "value" else F.col(c) for c in MESSAGE_COLUMNS]))

    def lane_topics(self) -> list[KafkaTopic]:
        """The topic itself: one stream reads all its partitions."""
        return [self]


@dataclass
class FolderTopic:
    """A topic log kept as Parquet files under `folder`.

    Each writing task appends one segment. With `segment_messages`, segments
    hold at most so many messages, and a stream reading `max_messages` per
    batch takes whole segments; only bounded drains need such small files.

    With `lanes`, segments are dealt to so many folders. Each is a topic of its
    own, so that many small batches can be under way at the same time.
    """
    folder: str
    name: str
    segment_messages: int | None = None
    lanes: int = 1

    def publish(self, messages: DataFrame) -> None:
        """Append messages (a `value` column) as new segments.

        Each writing task becomes one topic partition. Offsets rise within it
        and start above those of earlier publishes: the publish time in
        milliseconds since 2024 fills the high bits and the row's position in
        its task the low 23 bits, so a task may publish up to 8,388,608
        messages at once. The timestamp is the publish time.
        """
        millis = int(time.time() * 1000) - 1_704_067_200_000
        row_in_task = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        out = messages.select(
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.shiftleft(F.lit(millis).cast("long"), 23) + row_in_task).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.col("value"))
        self._append(out)

    def mirror(self, log: DataFrame) -> None:
        """Copy an existing log (with its partitions, offsets and timestamps) as segments.

        Each task copies a range of offsets, so one long partition is copied by many."""
        tasks = math.ceil(log.sparkSession.sparkContext.defaultParallelism / self.lanes) * self.lanes
        self._append(log.select(*MESSAGE_COLUMNS).repartitionByRange(tasks, "partition", "offset")
                     .sortWithinPartitions("partition", "offset"))

    def _append(self, log: DataFrame) -> None:
        by_lane = []
        if self.lanes > 1:
            by_lane = ["lane"]
            log = (log.withColumn("lane", F.spark_partition_id() % self.lanes)
                   .sortWithinPartitions("lane", "partition", "offset"))
        (log.write.mode("append").option("maxRecordsPerFile", self.segment_messages or 0)
         .partitionBy(*by_lane).parquet(self.folder))

    def lane_topics(self) -> list[FolderTopic]:
        """The lanes as topics; together they hold every message once.

        Each path is a pattern that matches only that lane: streams accept a folder not yet there only by pattern."""
        if self.lanes == 1:
            return [self]
        return [FolderTopic(f"{self.folder}/lane={{{lane}}}", self.name, self.segment_messages)
                for lane in range(self.lanes)]

    def _reader(self, spark: SparkSession, streaming: bool):
        return (spark.readStream if streaming else spark.read).schema(MESSAGE_SCHEMA)

    def read_stream(self, spark: SparkSession, max_messages: int | None = None) -> DataFrame:
        r = self._reader(spark, True)
        if max_messages:
            if not self.segment_messages or max_messages < self.segment_messages:
                raise ValueError("a batch bound needs segments of at most that size")
            r = r.option("maxFilesPerTrigger", str(max_messages // self.segment_messages))
        return r.parquet(self.folder).select(*MESSAGE_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark, False).parquet(self.folder).select(*MESSAGE_COLUMNS)


def dump_topic(tables_folder: str, table: str, topic_name: str) -> FolderTopic:
    """The topic dump saved as `<tables_folder>/<table>.parquet`, a file or a folder of part files.

    The path is a pattern that matches only that name: streams accept a single file only by pattern."""
    return FolderTopic(f"{tables_folder.rstrip('/')}/{table}.parque[t]", topic_name)
