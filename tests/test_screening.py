"""Screening topics: bad messages are set aside, the rest is landed (all messages are made up for the tests)."""

from __future__ import annotations

import json
import os

from claimwise.schemas import CLAIMS_TOPIC, POLICY_TOPIC
from claimwise.sources.topics import FolderTopic
from claimwise.streaming import screening
from claimwise.streaming.stream_queries import screen_topics
from tests.compare import duck
from tests.conftest import data_dir

CLAIM = {"claim_id": "C1", "customer_id": "7", "claim_amount": "12.345", "claim_date": "not-a-date",
         "claim_status": "Pending", "branch": "Mumbai"}
POLICY = {"id": "7", "Age": "44", "Previously_Insured": "0", "Vehicle_Age": "1-2 Year", "Vehicle_Damage": "No",
          "Annual_Premium": "2500.0"}


def _reasons(spark, values, rules):
    messages = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value string").selectExpr(
        "'t' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp", "value")
    return [r.reason for r in screening.screened(messages, rules).orderBy("offset").collect()]


def test_first_reason_of_claim_messages(spark):
    cases = [
        (json.dumps(CLAIM), None), (json.dumps(CLAIM | {"customer_id": 7, "claim_amount": 1e2}), None),
        ("", "not_an_object"), (None, "not_an_object"), ("[1]", "not_an_object"), ("null", "not_an_object"),
        (json.dumps(CLAIM) + " x", "not_an_object"), (json.dumps(CLAIM)[:-1], "not_an_object"), ("{}", "incomplete"),
        (json.dumps({"claim_id": "", "agent": "1"}), "unknown_key"), (json.dumps(CLAIM | {"branch": None}), "incomplete"),
        (json.dumps(CLAIM | {"branch": "", "claim_amount": "x"}), "incomplete"),
        (json.dumps(CLAIM | {"claim_amount": "x"}), "bad_number"), (json.dumps(CLAIM | {"claim_amount": "1e11"}), "bad_number"),
        (json.dumps(CLAIM | {"customer_id": "NaN"}), "bad_number"), (json.dumps(CLAIM | {"customer_id": {}}), "bad_number"),
        (json.dumps(CLAIM | {"branch": '"1 \\' * 200_000}), None), ("[" * 5000, "not_an_object"),
        (json.dumps(CLAIM | {"branch": [-1.5] * 100_000}), None),
    ]
    assert _reasons(spark, [v for v, _ in cases], screening.CLAIM_RULES) == [r for _, r in cases]


def test_first_reason_of_policy_messages(spark):
    cases = [(POLICY, None), (POLICY | {"Agent_Code": "1"}, None), (POLICY | {"Response": "maybe"}, "bad_number"),
             (POLICY | {"Vintage": ""}, None), (POLICY | {"Age": None, "Response": "maybe"}, "incomplete")]
    assert _reasons(spark, [json.dumps(v) for v, _ in cases], screening.POLICY_RULES) == [r for _, r in cases]


def test_screening_resumes_after_the_last_message(spark, scratch):
    topic = FolderTopic(f"{scratch}/log", CLAIMS_TOPIC)
    places = f"{scratch}/rows", f"{scratch}/quarantine", f"{scratch}/progress"
    for bad in ("no object", "another"):
        topic.publish(spark.createDataFrame([(json.dumps(CLAIM),), (bad,), (json.dumps(CLAIM),)], "value string"))
        assert screening.screen_topic(spark, topic, screening.CLAIM_RULES, *places).messages == 3
    rows = screening.read_rows(spark, places[0], screening.CLAIM_RULES)
    assert [(r.claim_id, r.customer_id, str(r.claim_amount)) for r in rows.collect()] == [("C1", 7, "12.35")] * 4
    assert sorted(r.value for r in screening.read_quarantine(spark, places[1]).collect()) == ["another", "no object"]


def test_rows_and_quarantine_add_up(spark, scratch):
    """Every message of the given topics is landed or set aside, at its own place."""
    folder = os.path.join(data_dir(), "sf0.001")
    counts = dict(duck(folder).execute("SELECT topic, count(*) FROM (FROM policy_messages UNION ALL FROM claim_messages) GROUP BY 1").fetchall())
    aside = {r.topic: r["count"] for r in screen_topics(spark, folder).groupBy("topic").count().collect()}
    for table, name, rules in (("policy_messages", POLICY_TOPIC, screening.POLICY_RULES),
                               ("claim_messages", CLAIMS_TOPIC, screening.CLAIM_RULES)):
        rows = screening.screened(spark.read.parquet(f"{folder}/{table}.parquet"), rules)
        assert rows.filter("reason IS NULL").count() + aside.get(name, 0) == counts[name]
