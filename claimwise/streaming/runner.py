"""Running a streaming query to the end of the data present when it starts.

Every query uses `Trigger.AvailableNow`: it processes what the source holds
at start, in bounded batches where the source is bounded, then stops. Progress
is kept in the checkpoint folder, so a restarted run resumes after the last
committed batch and a failed batch is processed again in full.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamReport:
    """Messages read per committed batch of one run."""
    batches: list[int] = field(default_factory=list)

    @property
    def messages(self) -> int:
        return sum(self.batches)


class _BatchCounts:
    """The messages read by each batch of a query, taken from its progress while it runs.

    Spark keeps the progress of the last 100 batches only, so `update` must be called more often than that. Only the
    two numbers needed are fetched: a listener in Python falls behind when batches are small and many."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.rows: list[int] = []
        self._last: int | None = None

    def update(self) -> None:
        new = []
        for progress in reversed(self.query._jsq.recentProgress()):
            batch = progress.batchId()
            if self._last is not None and batch <= self._last:
                break
            new.append((batch, int(progress.numInputRows())))
        if not new:
            return
        if self._last is not None and new[-1][0] != self._last + 1:
            raise RuntimeError(f"batches {self._last + 1} to {new[-1][0] - 1} of {self.query.name} were not counted")
        self._last = new[0][0]
        self.rows += [rows for _, rows in reversed(new)]


def state_partitions(spark: SparkSession) -> int:
    """Default partition count of a stream's state: one per core of the cluster.

    A stateful query keeps the partition count it first started with (it is
    stored in the checkpoint), so it is chosen from the cluster, not from a
    batch-oriented session default.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def _start(spark: SparkSession, start, partitions: int | None, name: str) -> StreamingQuery:
    """Start a query; with `partitions`, its shuffles and state use that many.

    The streaming engine copies the session settings when the query starts, so
    the count is set only around the start and the session keeps its own.
    """
    def trigger(writer):
        return writer.queryName(name).trigger(availableNow=True)

    if not partitions:
        return start(trigger)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return start(trigger)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(spark: SparkSession, start, partitions: int | None = None) -> StreamReport:
    """Start a query with `start(writer_trigger)` and wait until it has drained.

    `start` receives a function that applies the AvailableNow trigger to a
    DataStreamWriter and must return the started StreamingQuery. Stateful
    queries pass `partitions` (see `state_partitions`).
    """
    return run_all_available(spark, [start], partitions)


def run_all_available(spark: SparkSession, starts: list, partitions: int | None = None) -> StreamReport:
    """As `run_available` for several queries at the same time; if one fails, the others are stopped."""
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(_start(spark, start, partitions, f"claimwise-{uuid.uuid4().hex}"))
        counts = running = [_BatchCounts(query) for query in queries]
        while running:
            # The end is looked for first, so that the last batches of an ended query are counted.
            ended = [count.query.awaitTermination(1 / len(running)) for count in running]
            for count in running:
                count.update()
            running = [count for count, over in zip(running, ended) if not over]
    finally:
        for query in queries:
            query.stop()
    return StreamReport([rows for count in counts for rows in count.rows])


def run_until_first_batch(spark: SparkSession, starts: list, poll_seconds: float = 0.05) -> None:
    """Start queries and stop them all as soon as one reports a batch (a simulated stop)."""
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(start(lambda writer: writer.trigger(availableNow=True)))
        while any(query.isActive for query in queries) and all(query.lastProgress is None for query in queries):
            for query in queries:
                query.awaitTermination(poll_seconds)
    finally:
        for query in queries:
            query.stop()
