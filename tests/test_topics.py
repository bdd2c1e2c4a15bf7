"""Topic round trips, resumable drains, bounded batches and streaming parity."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from claimwise.functions.messages import decode_messages
from claimwise.plans import topic_queries
from claimwise.schemas import CLAIM_COLUMNS, CLAIMS_TOPIC, MESSAGE_SCHEMA, POLICY_COLUMNS, POLICY_TYPES
from claimwise.sources.tables import TableFolder
from claimwise.sources.topics import FolderTopic
from claimwise.streaming import live, stream_queries
from tests.conftest import data_dir


def small() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _multiset(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_published_policies_decode_to_the_export(spark):
    folder = small()
    published = topic_queries.publish_policies(spark, folder)
    assert published.filter(F.col("topic") != "insurance-policy").count() == 0
    fields = decode_messages(published, POLICY_COLUMNS, strict=True)
    text = [c for c in POLICY_COLUMNS if POLICY_TYPES[c].simpleString() == "string"]
    back = fields.select(*[F.col(c) if c in text else F.when(F.col(c) != "", F.col(c)).cast(POLICY_TYPES[c]).alias(c)
                           for c in POLICY_COLUMNS])
    # Text fields publish a null as '', so compare text with nulls read as ''.
    original = TableFolder(spark, folder).policies().select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in POLICY_COLUMNS])
    assert _multiset(back) == _multiset(original)


def test_published_claims_decode_to_the_union(spark):
    folder = small()
    published = topic_queries.publish_claims(spark, folder)
    fields = decode_messages(published, CLAIM_COLUMNS, strict=True)
    types = {"customer_id": "bigint", "claim_amount": "double"}
    back = fields.select(*[F.when(F.col(c) != "", F.col(c)).cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in CLAIM_COLUMNS])
    # Text fields publish a null as '', so compare text with nulls read as ''.
    union = None
    for df in TableFolder(spark, folder).branches().values():
        part = df.select(*[F.col(c) if c in types else F.coalesce(F.col(c), F.lit("")).alias(c)
                           for c in CLAIM_COLUMNS])
        union = part if union is None else union.unionByName(part)
    assert _multiset(back) == _multiset(union)


def test_resumed_drain_lands_every_message_once(spark):
    folder = small()
    resumed = topic_queries.drain_resume(spark, folder)
    plain = topic_queries.drain_claims(spark, folder)
    assert _multiset(resumed) == _multiset(plain)
    assert resumed.count() == TableFolder(spark, folder).read("claim_messages").count()


def test_bounded_drain_matches_unbounded(spark):
    folder = small()
    assert _multiset(topic_queries.stream_bounded_batches(spark, folder)) == \
        _multiset(topic_queries.drain_policies(spark, folder))


def test_stream_totals_equal_batch_totals_from_topic(spark):
    folder = small()
    assert _multiset(stream_queries.stream_claim_totals(spark, folder)) == \
        _multiset(topic_queries.claims_from_topic(spark, folder))


def test_watermarked_windows_never_exceed_unbounded_windows(spark):
    folder = small()
    full = {r.window_start: r.message_count for r in stream_queries.stream_claims_daily_windows(spark, folder).collect()}
    closed = stream_queries.stream_claims_watermarked_windows(spark, folder).collect()
    assert closed
    for r in closed:
        assert r.message_count <= full[r.window_start]


def test_stream_totals_across_many_batches(spark, scratch):
    from claimwise.schemas import CLAIMS_TOPIC
    from claimwise.sources.topics import FolderTopic
    from claimwise.plans.inputs import Inputs
    from claimwise.streaming import live
    folder = small()
    topic = FolderTopic(f"{scratch}/log", CLAIMS_TOPIC, segment_messages=50)
    topic.mirror(topic_queries.claims_topic(folder).read(spark))
    totals = live.stream_claim_totals(spark, topic.read_stream(spark, 50), Inputs(spark, folder).policy_ids,
                                      f"{scratch}/work")
    assert _multiset(totals) == _multiset(topic_queries.claims_from_topic(spark, folder))


@pytest.mark.parametrize("bucket", [1, 7, 1 << 20])
def test_partition_summary_with_small_offset_buckets(spark, bucket):
    from claimwise.plans.reference import reference_sql
    from tests.compare import diff, duck
    folder = small()
    messages = topic_queries.policy_topic(folder).read(spark).unionByName(
        topic_queries.claims_topic(folder).read(spark))
    got = topic_queries.partition_summary(messages, bucket).collect()
    want = duck(folder).execute(reference_sql()["topic_partition_summary"]).fetchall()
    assert not diff(got, want)


def test_back_to_back_publishes_keep_positions_unique(spark, scratch):
    from claimwise.schemas import CLAIMS_TOPIC
    from claimwise.sources.topics import FolderTopic
    topic = FolderTopic(f"{scratch}/log", CLAIMS_TOPIC)
    values = spark.createDataFrame([(f"m{i}",) for i in range(20)], "value string").repartition(3)
    topic.publish(values)
    topic.publish(values)
    log = topic.read(spark)
    assert log.count() == 40
    assert log.select("partition", "offset").distinct().count() == 40


def _halves(spark, folder):
    log = topic_queries.claims_topic(folder).read(spark)
    first = log.filter(F.col("offset") % 2 == 0)
    return first, log.subtract(first)


@pytest.mark.parametrize("job", ["dedup", "totals", "windows"])
def test_stateful_streams_resume_across_runs(spark, scratch, job):
    from claimwise.plans.inputs import Inputs
    from claimwise.schemas import CLAIMS_TOPIC
    from claimwise.sources.topics import FolderTopic
    from claimwise.streaming import live
    folder = small()
    ids = Inputs(spark, folder).policy_ids

    def run(topic, work):
        stream = topic.read_stream(spark)
        if job == "dedup":
            return live.dedup_claims(spark, stream, work)
        if job == "totals":
            return live.stream_claim_totals(spark, stream, ids, work)
        return live.daily_windows(spark, stream, work)

    first, second = _halves(spark, folder)
    topic = FolderTopic(f"{scratch}/log", CLAIMS_TOPIC)
    topic.mirror(first)
    run(topic, f"{scratch}/work")
    topic.mirror(second)
    resumed = run(topic, f"{scratch}/work")
    whole = FolderTopic(f"{scratch}/whole", CLAIMS_TOPIC)
    whole.mirror(topic_queries.claims_topic(folder).read(spark))
    assert _multiset(resumed) == _multiset(run(whole, f"{scratch}/work-whole"))


def test_topic_stored_as_part_files_is_read_whole(spark, tables_dir, scratch):
    for table in ("claim_messages", "policy_messages", "policy_rows"):
        spark.read.parquet(f"{tables_dir}/sf0.001/{table}.parquet").repartition(4).write.parquet(f"{scratch}/{table}.parquet")
    count = spark.read.parquet(f"{scratch}/claim_messages.parquet").count()
    assert topic_queries.drain_claims(spark, scratch).count() == count
    assert stream_queries.stream_claims_daily_windows(spark, scratch).groupBy().sum("message_count").first()[0] == count


def test_only_late_messages_miss_their_window(spark, scratch):
    """Made-up claims: three days in one batch, then one message for the first day and one much later."""
    def arrive(days):
        rows = [(CLAIMS_TOPIC, 0, d, datetime.datetime(2024, 1, d), '{"claim_amount":"1"}') for d in days]
        (spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/log"))

    topic = FolderTopic(f"{scratch}/log", CLAIMS_TOPIC)
    for days in ((1, 2, 9), (1, 20), (25,)):
        arrive(days)
        windows = live.watermarked_windows(spark, topic.read_stream(spark), f"{scratch}/work")
    assert {r["window_start"].day: r["message_count"] for r in windows.collect()} == {1: 1, 2: 1, 9: 1, 20: 1}


def _claims_in_lanes(spark, folder, values):
    """A topic in four lanes of segments of ten messages."""
    topic = FolderTopic(folder, CLAIMS_TOPIC, segment_messages=10, lanes=4)
    rows = [(CLAIMS_TOPIC, 0, n, datetime.datetime(2024, 1, 1), value) for n, value in enumerate(values)]
    topic.mirror(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    return topic
