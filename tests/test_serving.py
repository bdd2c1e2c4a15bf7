"""Serving loads: stored rows win, and a repeated refresh inserts nothing."""

from __future__ import annotations

import os

from claimwise.operators.serving import ServingTable
from claimwise.plans import serving_queries
from claimwise.schemas import RISK_SCHEMA
from claimwise.sources.tables import TableFolder
from tests.conftest import data_dir


def test_second_refresh_inserts_nothing(spark, scratch):
    tables = TableFolder(spark, os.path.join(data_dir(), "sf0.001"))
    first = serving_queries.refresh(spark, tables, scratch)
    second = serving_queries.refresh(spark, tables, scratch)
    assert first["premium_inserted"] > 0
    for t in ("premium", "claims", "risk"):
        assert second[f"{t}_inserted"] == 0
        assert second[f"{t}_offered"] == first[f"{t}_offered"]
    # Every message is landed once: the second run lands only what it published anew.
    assert second["policies_landed"] == second["policies_published"]
    assert second["claims_landed"] == second["claims_published"]


def test_stored_rows_are_never_updated(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    stored = {r.id: tuple(r) for r in TableFolder(spark, folder).read("premium_served").collect()}
    after = {r.id: tuple(r) for r in serving_queries.load_premium(spark, folder).collect()}
    assert all(after[i] == row for i, row in stored.items())
    assert len(after) > len(stored)


def test_snapshot_keeps_content_and_later_loads(spark, scratch):
    table = ServingTable("risk", "id", RISK_SCHEMA, f"{scratch}/inserts")
    for i in range(3):
        table.load(spark, spark.createDataFrame([(str(i), "10", "Low")], "id string, Risk_Score string, Risk_Level string"))
    snap = table.snapshot(spark, f"{scratch}/snap", f"{scratch}/inserts2", files=1)
    assert sorted(tuple(r) for r in snap.read(spark).collect()) == sorted(tuple(r) for r in table.read(spark).collect())
    report = snap.load(spark, spark.createDataFrame([("1", "99", "High"), ("7", "20", "Low")],
                                                    "id string, Risk_Score string, Risk_Level string"))
    assert (report.offered, report.inserted) == (2, 1)
    assert snap.read(spark).count() == 4


def _risks(spark, rows):
    return spark.createDataFrame(rows, "id bigint, Risk_Score int, Risk_Level string")


def test_sync_replaces_stale_rows_and_keeps_them_in_the_history(spark, scratch):
    _risks(spark, [(1, 10, "Low"), (2, 20, None), (3, 30, None), (4, 40, "Medium"), (5, None, "Low")]).write.parquet(
        f"{scratch}/stored")
    table = ServingTable("risk", "id", RISK_SCHEMA, f"{scratch}/changes", f"{scratch}/stored")
    table.load(spark, _risks(spark, [(4, 99, "High"), (6, 60, "Medium")]))
    current = _risks(spark, [(1, 10, "Low"), (2, 20, "Low"), (3, 30, None), (5, 50, "Low"), (6, 70, "High"), (7, 0, "Low"),
                             (7, 0, "Low"), (None, 5, "Low")])
    changed = {(r.id, r.change) for r in table.sync(spark, current).collect()}
    assert changed == {(2, "corrected"), (5, "corrected"), (6, "corrected"), (7, "added")}
    content = [(1, 10, "Low"), (2, 20, "Low"), (3, 30, None), (4, 40, "Medium"), (5, 50, "Low"), (6, 70, "High"), (7, 0, "Low")]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == content
    replaced = [(2, 20, None), (5, None, "Low"), (6, 60, "Medium")]
    history = table.history(spark)
    assert sorted(tuple(r)[:3] for r in history.collect()) == replaced
    assert history.filter("changed_at IS NULL").count() == 0
    # The same results again change nothing, and later loads add to the new version.
    assert table.sync(spark, current).count() == 0
    assert table.load(spark, _risks(spark, [(7, 1, "Low"), (8, 1, "Low")])).inserted == 1
    assert table.read(spark).count() == 8 and table.history(spark).count() == 3


def test_a_change_cut_short_stays_invisible(spark, scratch):
    table = ServingTable("risk", "id", RISK_SCHEMA, f"{scratch}/changes")
    table.load(spark, _risks(spark, [(1, 10, "Low")]))
    # Files without the mark of a finished job, as a run leaves them that dies while it commits.
    for kind in ("insert", "version"):
        _risks(spark, [(9, 90, "High")]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{scratch}/changes/0000000002-{kind}")
    assert [r.id for r in table.read(spark).collect()] == [1]
    assert table.load(spark, _risks(spark, [(9, 50, "Medium")])).inserted == 1
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 10, "Low"), (9, 50, "Medium")]


def test_sync_of_all_tables_twice(spark, scratch):
    tables = TableFolder(spark, os.path.join(data_dir(), "sf0.001"))
    serving_queries.compute_results(spark, tables, scratch)
    results = {t: f"{scratch}/{t}" for t in ("premium", "claims", "risk")}
    serving = serving_queries.serving_tables(tables, scratch)
    assert serving_queries.sync_results(spark, serving, results).count() > 0
    assert serving_queries.sync_results(spark, serving, results).count() == 0
