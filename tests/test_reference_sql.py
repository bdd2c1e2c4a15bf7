"""Every query with reference SQL returns the same rows on Spark as the SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from claimwise.plans import claim_queries, policy_queries, refresh, serving_queries, topic_queries
from claimwise.streaming import stream_queries
from claimwise.plans.reference import reference_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

MODULES = (policy_queries, claim_queries, topic_queries, serving_queries, stream_queries, refresh)
QUERIES = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in reference_sql()}


def folders():
    base = os.environ.get("TEST_DATA_DIR", "")
    return [f for f in (os.path.join(base, "sf0.001"), os.path.join(base, "odd")) if os.path.isdir(f)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = QUERIES[name](spark, folder).collect()
    want = duck(folder).execute(reference_sql()[name]).fetchall()
    problem = diff(got, want)
    assert not problem, f"{name} on {folder_name}: {problem}"
