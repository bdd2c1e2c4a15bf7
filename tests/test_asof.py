"""The as-of join against a plain search, and worked cases of ties and late versions (rows made up for the test)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from claimwise.operators.asof import with_version_as_of

START = datetime(2024, 1, 1)


def joined(spark, events, versions, bucket_seconds=86_400):
    e = spark.createDataFrame(events, "event int, key bigint, at timestamp, note string").repartition(3)
    v = spark.createDataFrame(versions, "key bigint, at timestamp, part int, place bigint, note string").repartition(3)
    rows = with_version_as_of(e, v, "key", "at", ["part", "place"], bucket_seconds).collect()
    assert len(rows) == len(events)
    return {r["event"]: r["version"]["note"] if r["version"] else None for r in rows}


def test_ties_late_versions_and_missing_keys(spark):
    day = [START + timedelta(days=n) for n in range(6)]
    versions = [(1, day[1], 0, 1, "old"), (1, day[3], 0, 9, "lower part"), (1, day[3], 1, 2, "higher part"),
                (1, day[3], 1, 1, "same part, earlier"), (None, day[0], 0, 0, "no key"), (2, day[5], 0, 0, "too late")]
    events = [(1, 1, day[0], "x"), (2, 1, day[1], "x"), (3, 1, day[2], None), (4, 1, day[3], "x"), (5, 1, day[5], "x"),
              (6, None, day[5], "x"), (7, 2, day[4], "x"), (8, 3, day[5], "x"), (9, 1, None, "x")]
    assert joined(spark, events, versions) == {1: None, 2: "old", 3: "old", 4: "higher part", 5: "higher part",
                                               6: None, 7: None, 8: None, 9: None}
    assert joined(spark, events, []) == dict.fromkeys(range(1, 10))


def test_equals_a_plain_search(spark):
    r = random.Random(5)

    def moment():
        return START + timedelta(hours=r.randint(0, 400))

    versions = [(r.randint(1, 4), moment(), r.randint(0, 1), i, str(i)) for i in range(150)]
    events = [(i, r.choice([1, 1, 1, 2, 3, 4, 5]), moment(), "e") for i in range(400)]
    expected = {i: max(((at, part, place, note) for k, at, part, place, note in versions if k == key and at <= t),
                       default=(None,))[-1] for i, key, t, _ in events}
    for seconds in (3_600, 86_400, 10 ** 9):
        assert joined(spark, events, versions, seconds) == expected
