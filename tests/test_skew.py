"""The salted join returns exactly the plain join's rows."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimwise.operators.skew import mark_members, salted_join


@pytest.fixture
def frames(spark):
    # Made-up rows: key 17 is hot, 99 has no match, None never matches.
    left = spark.createDataFrame(
        [(17, i) for i in range(50)] + [(1, 1), (2, 2), (99, 3), (None, 4), (2, 5)], "k bigint, v int")
    right = spark.createDataFrame([(17, "fleet"), (1, "a"), (2, "b"), (5, "unused")], "k bigint, tag string")
    return left, right


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left", "inner"])
@pytest.mark.parametrize("hot_rows", [1, 10, 1_000_000])
def test_split_equals_plain(frames, how, hot_rows):
    left, right = frames
    got = Counter(tuple(r) for r in salted_join(left, right, "k", how, hot_rows).collect())
    want = Counter(tuple(r) for r in left.join(right, "k", how).select(*salted_join(left, right, "k", how, hot_rows).columns).collect())
    assert got == want


def test_mark_members(frames):
    left, right = frames
    flags = {(r.k, r.v): r.known for r in mark_members(left, right.select("k"), "k", "known", hot_rows=5).collect()}
    assert flags[(17, 0)] and flags[(1, 1)] and not flags[(99, 3)] and not flags[(None, 4)]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from([None, 1, 2, 3, 17]), max_size=60), st.sets(st.integers(0, 20), max_size=6),
       st.integers(1, 8), st.sampled_from(["left_semi", "left_anti", "left", "inner"]))
def test_salted_join_property(spark, left_keys, right_keys, hot_rows, how):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(left_keys)], "k bigint, v int")
    right = spark.createDataFrame([(k, f"t{k}") for k in sorted(right_keys)], "k bigint, tag string")
    got = salted_join(left, right, "k", how, hot_rows)
    want = left.join(right, "k", how).select(*got.columns)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
