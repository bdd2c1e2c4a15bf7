"""Properties: cleaning is idempotent and independent of row order and partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwise.operators.claims import clean_claims, claim_totals
from claimwise.operators.policies import clean_policies, complete_policies
from tests.rows import CLAIM_DDL, POLICY_DDL

# Made-up policy rows drawn from small domains so ids repeat and values collide.
policy_row = st.tuples(
    st.integers(1, 6), st.sampled_from([None, "Male", "Female"]), st.sampled_from([None, 30, 61]),
    st.just(1), st.sampled_from([None, 28.0]), st.sampled_from([None, 0, 1]),
    st.sampled_from([None, "", "> 2 Years", "1-2 Year"]), st.sampled_from([None, "Yes", "No", "yes"]),
    st.sampled_from([None, float("nan"), 100.0, 50000.01]), st.just(26.0), st.just(100), st.sampled_from([0, 1]))

claim_row = st.tuples(
    st.sampled_from(["C1", "C2", "c1", "C1 ", None]), st.sampled_from([1, 2, 17, None]),
    st.sampled_from([10.0, -5.5, 0.0, None]), st.sampled_from(["2024-01-01", "", None]),
    st.sampled_from(["Approved", "Pending"]), st.sampled_from(["Chennai", "Mumbai"]))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(policy_row, max_size=25), st.integers(1, 4))
def test_policy_cleaning_is_order_free_and_idempotent(spark, rows, parts):
    df = spark.createDataFrame(rows, POLICY_DDL)
    once = clean_policies(df)
    shuffled = clean_policies(df.repartition(parts).orderBy(F.rand(7)))
    assert _rows(once) == _rows(shuffled)
    twice = clean_policies(once.withColumn("Annual_Premium", F.col("Annual_Premium").cast("double")))
    assert _rows(twice) == _rows(once)
    assert _rows(complete_policies(complete_policies(df))) == _rows(complete_policies(df))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(claim_row, max_size=25), st.integers(1, 4))
def test_claim_totals_add_up_and_ignore_order(spark, rows, parts):
    df = spark.createDataFrame(rows, CLAIM_DDL)
    ids = spark.createDataFrame([(1,), (17,), (17,)], "id bigint")
    clean = clean_claims(df)
    assert _rows(clean) == _rows(clean_claims(df.repartition(parts).orderBy(F.rand(3))))
    totals = claim_totals(clean, ids).collect()
    valid = clean.join(ids.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
    assert sum(r.Total_Claim_Amount for r in totals) == (valid.agg(F.sum("claim_amount")).first()[0] or 0)
    assert sum(r.claim_count for r in totals) == valid.count()
