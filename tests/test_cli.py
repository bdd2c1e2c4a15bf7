"""The command-line entry point runs jobs from flags or environment variables."""

from __future__ import annotations

import os

import pytest

from claimwise.cli import run
from claimwise.schemas import PREMIUM_SCHEMA
from claimwise.sources.csv_files import read_parts
from tests.conftest import data_dir
from tests.rows import EDGE_CLAIMS, write_tables


def test_premium_from_flags(spark, scratch):
    policy = os.path.join(data_dir(), "sf0.001", "policy_rows.parquet")
    counts = run(spark, ["premium", "--policy", policy, "--output", f"{scratch}/premium"])
    assert counts["premium_rows"] == read_parts(spark, f"{scratch}/premium", PREMIUM_SCHEMA).count() > 0


def test_claims_from_environment(spark, scratch, monkeypatch):
    folder = os.path.join(data_dir(), "sf0.001")
    monkeypatch.setenv("POLICY_INPUT_PATH", f"{folder}/policy_rows.parquet")
    for city in ("chennai", "bangalore", "hyderabad", "mumbai"):
        monkeypatch.setenv(f"CLAIMS_{city.upper()}_PATH", f"{folder}/claims_{city}.parquet")
    monkeypatch.setenv("CLAIMS_OUTPUT_PATH", f"{scratch}/claims")
    counts = run(spark, ["claims"])
    assert counts["claim_customers"] > 0


def test_unset_branch_location_stops_the_job(spark, scratch, monkeypatch):
    for city in ("chennai", "bangalore", "hyderabad", "mumbai"):
        monkeypatch.delenv(f"CLAIMS_{city.upper()}_PATH", raising=False)
    with pytest.raises(ValueError, match="branch location unset"):
        run(spark, ["claims", "--policy", "p", "--output", f"{scratch}/c"])


def test_exports_are_published_whole_or_not_at_all(spark, scratch):
    write_tables(spark, scratch)
    flags = [x for city in ("chennai", "bangalore", "hyderabad", "mumbai")
             for x in (f"--{city}", f"{scratch}/claims_{city}.parquet")]
    sent = run(spark, ["publish-claims", *flags, "--topic-folder", f"{scratch}/claims-log"])
    assert sent["messages"] == spark.read.parquet(f"{scratch}/claims-log").count() == sum(map(len, EDGE_CLAIMS.values()))
    with pytest.raises(ValueError, match="claims_mumbai"):
        run(spark, ["publish-claims", *flags[:-2], "--topic-folder", f"{scratch}/other-log"])
    assert not os.path.exists(f"{scratch}/other-log")
    sent = run(spark, ["publish-policies", "--policy", f"{scratch}/policy_rows.parquet",
                       "--topic-folder", f"{scratch}/policy-log"])
    assert sent["messages"] == spark.read.parquet(f"{scratch}/policy_rows.parquet").count()


def test_results_are_loaded_once(spark, scratch):
    results = {"premium": ("id,Base_Premium,Final_Premium,Premium_Status", "1,100.00,120.00,Normal"),
               "claims": ("customer_id,Total_Claim_Amount", "7,55.50"), "risk": ("id,Risk_Score,Risk_Level", "1,40,Medium")}
    flags = ["--serving", f"{scratch}/served"]
    for name, lines in results.items():
        os.mkdir(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/part-0.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        flags += [f"--{name}", f"{scratch}/{name}"]
    loaded = run(spark, ["load", *flags])
    assert list(loaded.items()) == [("premium_inserted", 1), ("claims_inserted", 1), ("risk_inserted", 1)]
    assert set(run(spark, ["load", *flags]).values()) == {0}
    with pytest.raises(ValueError, match="risk"):
        run(spark, ["load", *flags[:-2]])
