"""Plan shape: no Python evaluation, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import os

import pytest

from claimwise.plans import claim_queries, policy_queries
from claimwise.plans.reference import reference_sql
from tests.conftest import data_dir

BATCH = {name: getattr(policy_queries, name, None) or getattr(claim_queries, name, None)
         for name in list(policy_queries.__dict__) + list(claim_queries.__dict__)
         if name in reference_sql() and (hasattr(policy_queries, name) or hasattr(claim_queries, name))}
# Queries that write before returning: their plan is a scan of the written result.
WRITES = {"premium_job", "risk_job", "rating_job", "claims_job", "dropped_policy_rows", "dropped_claim_rows",
          "stage_counts"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in BATCH if n not in WRITES and n != "require_columns"))
def test_no_python_or_cartesian(spark, name):
    text = plan_text(BATCH[name](spark, os.path.join(data_dir(), "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan has {node}"


def test_scan_reads_only_needed_columns(spark):
    df = policy_queries.policy_distinct_ids(spark, os.path.join(data_dir(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint>" in text
    assert "IsNotNull(id)" in text


def test_quarantine_filters_reach_the_scan(spark):
    df = claim_queries.claims_drop_nulls(spark, os.path.join(data_dir(), "sf0.001"))
    assert "PushedFilters: [IsNotNull(claim_id)" in plan_text(df)
