"""Approximate summaries stay within their error bounds; propensity beats the quality bar."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimwise.plans import claim_queries, claim_sql, policy_queries
from claimwise.sources.tables import TableFolder
from tests.compare import duck
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_distinct_claimants_within_5_percent(spark, folder):
    got = dict(claim_queries.approx_distinct_claimants_by_branch(spark, folder).collect())
    for name, df in TableFolder(spark, folder).branches().items():
        exact = df.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().count()
        assert abs(got[name] - exact) <= 0.05 * exact


def _rank_ok(values, v, q):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q - 0.01) * n and below <= (q + 0.01) * n and v in set(values)


def test_claim_amount_quantiles(spark, folder):
    values = [r[0] for r in claim_queries.valid_claims(spark, folder).select("claim_amount").collect()]
    rows = claim_queries.approx_claim_amount_quantiles(spark, folder).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(values, r.claim_amount, r.q)


def test_premium_quantiles_by_risk(spark, folder):
    rated = policy_queries.rating_job(spark, folder).select("Risk_Level", "Final_Premium").collect()
    by_level = {}
    for r in rated:
        by_level.setdefault(r.Risk_Level, []).append(r.Final_Premium)
    rows = policy_queries.approx_premium_quantiles_by_risk(spark, folder).collect()
    assert len(rows) == 3 * len(by_level)
    for r in rows:
        assert _rank_ok(by_level[r.Risk_Level], r.Final_Premium, r.q)


def test_heavy_claimants(spark, folder):
    valid = claim_queries.valid_claims(spark, folder)
    n = valid.count()
    shares = {r.customer_id: r["count"] / n for r in valid.groupBy("customer_id").count().collect()}
    got = dict(claim_queries.approx_heavy_claimants(spark, folder).collect())
    for c, s in shares.items():
        if s >= 0.01:
            assert c in got and abs(got[c] - s) <= 0.1 * s
        if s < 0.005:
            assert c not in got


def test_response_propensity_auc(spark, folder):
    scores = policy_queries.response_propensity(spark, folder)
    labels = policy_queries.clean_policies(spark, folder).select("id", "Response")
    rows = scores.join(labels, "id").filter(F.col("Response").isNotNull()).collect()
    assert scores.count() == labels.count()
    assert all(0.0 <= r.response_score <= 1.0 for r in rows)
    pos = [r.response_score for r in rows if r.Response == 1]
    neg = [r.response_score for r in rows if r.Response == 0]
    import bisect
    neg.sort()
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    assert wins / (len(pos) * len(neg)) >= 0.79


def test_active_claimants_are_close_to_the_exact_count(spark, tables_dir):
    folder = os.path.join(tables_dir, "sf0.001")
    exact = {(day, n): count for day, n, count in duck(folder).execute(claim_sql.ACTIVE_CLAIMANTS_EXACT_SQL).fetchall()}
    rows = claim_queries.active_claimants(spark, folder).collect()
    assert len(rows) == len(exact)
    assert all(abs(r["distinct_customers"] / exact[r["claim_date"], r["window_days"]] - 1) <= 0.05 for r in rows)
