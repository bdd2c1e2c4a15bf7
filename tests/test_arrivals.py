"""Worked cases for what arrives on the topics (all messages and rows are made up for the tests)."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from claimwise.operators.active import claimants_between, daily_claimants
from claimwise.operators.bursts import claim_bursts
from claimwise.operators.claims import double_claims
from claimwise.operators.reserving import claim_reserves, reporting_delays
from claimwise.plans.refresh import current_policies, refreshed_policies
from claimwise.schemas import MESSAGE_SCHEMA
from claimwise.streaming.reviews import PolicyChangeReview
from tests.rows import CLAIM_DDL, POLICY_DDL, policy

START = datetime.datetime(2024, 3, 1)


def day(n: float) -> datetime.datetime:
    return START + datetime.timedelta(days=n)


def test_newest_whole_version_wins(spark):
    exported = spark.createDataFrame([policy(i, 30, 1, "1-2 Year", "No", 100.0) for i in (1, 2, 3)], POLICY_DDL)
    messages = [
        (day(1), 0, 1, *policy(1, 61, 1, "1-2 Year", "No", 200.0)), (day(5), 0, 2, *policy(1, None, 1, "1-2 Year", "No", 9.0)),
        (day(2), 0, 9, *policy(2, 30, 1, "1-2 Year", "No", 300.0)), (day(2), 1, 0, *policy(2, 30, 1, "1-2 Year", "No", 400.0)),
        (day(1), 0, 3, *policy(4, 30, 1, "1-2 Year", "No", 500.0)), (day(0), 0, 4, *policy(4, 30, 1, "1-2 Year", "No", 1.0)),
    ]
    arrived = spark.createDataFrame(messages, "timestamp timestamp, partition int, offset bigint, " + POLICY_DDL)
    current = current_policies(exported, arrived).repartition(3)
    claims = spark.createDataFrame([("a", 1, 10.0), ("b", 1, 5.5), ("c", 9, 1.0)], "claim_id string, customer_id bigint, claim_amount double")
    rows = {r["id"]: (r["source"], r["Base_Premium"], r["Total_Claim_Amount"]) for r in refreshed_policies(current, claims).collect()}
    assert rows == {1: ("topic", Decimal(200), Decimal("15.50")), 2: ("topic", Decimal(400), None),
                    3: ("export", Decimal(100), None), 4: ("topic", Decimal(500), None)}


def test_bursts_end_after_a_week_without_claims(spark):
    second = 1 / 86_400
    times = {1: [0, 7, 14, 21 + second, 22, 23.5], 2: [0, 8, 9], 3: [1, 1, 1], None: [1, 2, 3]}
    rows = [(c, day(t), Decimal("1.10") if t else None) for c, ts in times.items() for t in ts]
    arrivals = spark.createDataFrame(rows, "customer_id bigint, first_timestamp timestamp, amount decimal(12,2)")
    found = {(r["customer_id"], r["burst_start"]): (r["burst_end"], r["claim_count"], r["amount_total"])
             for r in claim_bursts(arrivals).collect()}
    assert found == {(1, day(0)): (day(14), 3, Decimal("2.20")), (1, day(21 + second)): (day(23.5), 3, Decimal("3.30")),
                     (3, day(1)): (day(1), 3, Decimal("3.30"))}


def test_reserves_follow_older_months(spark):
    rows = [("2024-01-05", 0, 100), ("2024-01-06", 1, 50), ("05/01/2024", 2, 30), ("2024/02/01", 0, 200), ("2024-02-09", 1, 100),
            ("2024-03-31", 0, 400), ("2024-03-30", 5, 7), ("2024-02-30", 0, 1), ("", 0, None)]
    arrivals = spark.createDataFrame(
        [(datetime.datetime(2024, max(1, int(d[5:7]) if d[4:5] in "-/" and d else 1) + delay, 28), d, a and str(a)) for d, delay, a in rows],
        "first_timestamp timestamp, claim_date string, claim_amount string")
    delays = reporting_delays(arrivals)
    assert delays.agg(F.sum("claim_count")).first()[0] == len(rows)
    assert delays.filter("claim_month IS NULL").select("claim_count", "amount_total", "cumulative_amount").first() == (2, 1, 1)
    found = {r["claim_month"].month: tuple(r)[1:] for r in claim_reserves(delays, datetime.date(2024, 3, 1)).collect()}
    # From age 0 to 1 the older months grew from 300 to 450, from age 1 to 2 January grew from 150 to 180.
    assert {m: (float(r), round(g, 9), round(e, 6), float(later)) for m, (r, g, e, later) in found.items()} == {
        1: (180, 1, 180, 0), 2: (300, 1.2, 360, 0), 3: (400, 1.8, 720, 7)}


def test_double_claims_and_active_claimants(spark):
    rows = [("A", 1, 5.0, "2024-03-01", "x", "x"), ("a ", 1, 5.0, "01/03/2024", "y", "y"), ("B", 1, 5.0, "2024-03-02", "x", "x"),
            ("C", 2, 5.0, "2024-03-01", "x", "x"), ("D", 9, 5.0, "2024-03-01", "x", "x"), ("E", 9, 5.0, "2024-03-01", "x", "x"),
            ("F", 2, 5.0, "2024-02-30", "x", "x"), ("G", 2, 5.0, "2024-02-30", "x", "x")]
    claims = spark.createDataFrame(rows, CLAIM_DDL).withColumn("claim_amount", F.col("claim_amount").cast("decimal(12,2)"))
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert [tuple(r) for r in double_claims(claims, ids).collect()] == [
        (1, datetime.date(2024, 3, 1), Decimal(5), ["A", "a "], Decimal(5))]
    daily = daily_claimants(claims, ids)
    for first, last, n in ((1, 2, 2), (2, 2, 1), (3, 9, 0)):
        found = claimants_between(daily, datetime.date(2024, 3, first), datetime.date(2024, 3, last)).first()[0]
        assert round(found) == n


def test_policy_change_review_in_any_order(spark, scratch):
    def messages(rows, path):
        """One file, so one batch, a row."""
        for i, (partition, offset, at, value) in enumerate(rows):
            (spark.createDataFrame([("t", partition, offset, day(at), json.dumps(value))], MESSAGE_SCHEMA)
             .coalesce(1).write.mode("append").parquet(f"{path}"))
        return lambda: spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)

    policies = messages([(0, 0, 10, {"id": "1", "Age": "30"}), (0, 1, 12, {"id": "1", "Age": "30"}),
                         (0, 2, 11, {"id": "1", "Age": "31"}), (0, 3, 0, {"id": ""})], f"{scratch}/policies")
    claim = {"customer_id": "1", "claim_amount": "1"}
    claims = messages([(0, 0, 40, {"claim_id": "A", **claim}), (0, 1, 40.5, {"claim_id": "B", **claim}),
                       (1, 0, 10.5, {"claim_id": "C", "customer_id": "2"}), (1, 1, 10.25, {"claim_id": "C", **claim}),
                       (1, 2, 9, {"claim_id": "D", **claim}), (1, 3, 11, {"claim_id": "E"})], f"{scratch}/claims")
    expected = {("A", 0), ("A", 2), ("B", 2), ("C", 0)}
    for first in (True, False):
        review = PolicyChangeReview(spark, f"{scratch}/review-{first}")
        steps = [lambda: review.read_policies(policies()), lambda: review.read_claims(claims())]
        for step in steps if first else steps[::-1]:
            step()
        rows = review.rows().collect()
        assert len(rows) == 4 and {(r["claim_id"], r["policy_offset"]) for r in rows} == expected
