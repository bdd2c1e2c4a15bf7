"""Hand-worked thresholds, rounding, duplicates, nulls and orphans."""

from __future__ import annotations

from decimal import Decimal

from claimwise.plans import claim_queries, policy_queries
from tests.rows import EXPECTED_RATING, EXPECTED_TOTALS, write_tables


def test_rating_edges(spark, scratch):
    write_tables(spark, scratch)
    rows = {r.id: r for r in policy_queries.rating_job(spark, scratch).collect()}
    assert set(rows) == set(EXPECTED_RATING)
    for i, (final, status, score, level) in EXPECTED_RATING.items():
        r = rows[i]
        assert (r.Final_Premium, r.Premium_Status, r.Risk_Score, r.Risk_Level) == (Decimal(final), status, score, level), i


def test_premium_and_risk_jobs_agree_with_rating(spark, scratch):
    write_tables(spark, scratch)
    rating = {r.id: r for r in policy_queries.rating_job(spark, scratch).collect()}
    premium = policy_queries.premium_job(spark, scratch).collect()
    risk = policy_queries.risk_job(spark, scratch).collect()
    assert {r.id: (r.Base_Premium, r.Final_Premium, r.Premium_Status) for r in premium} == {
        i: (r.Base_Premium, r.Final_Premium, r.Premium_Status) for i, r in rating.items()}
    assert {r.id: (r.Risk_Score, r.Risk_Level) for r in risk} == {
        i: (r.Risk_Score, r.Risk_Level) for i, r in rating.items()}


def test_claim_totals_edges(spark, scratch):
    write_tables(spark, scratch)
    got = {r.customer_id: str(r.Total_Claim_Amount) for r in claim_queries.claims_job(spark, scratch).collect()}
    assert got == EXPECTED_TOTALS


def test_stage_counts_edges(spark, scratch):
    write_tables(spark, scratch)
    counts = dict(claim_queries.stage_counts(spark, scratch).collect())
    assert counts["claims_cleaned"] == 7 and counts["claims_valid"] == 6 and counts["claim_customers"] == 4
    assert counts["policies_cleaned"] == counts["premium_rows"] == counts["risk_rows"] == len(EXPECTED_RATING)


def test_incomplete_copy_loses_and_quarantine_accounts_for_every_row(spark, scratch):
    write_tables(spark, scratch)
    dropped = policy_queries.dropped_policy_rows(spark, scratch).collect()
    reasons = sorted((r.id, r.reason) for r in dropped)
    assert reasons == [(12, "incomplete"), (13, "duplicate_id"), (16, "incomplete"), (18, "incomplete"),
                       (19, "incomplete")]
    kept = policy_queries.clean_policies(spark, scratch).count()
    assert kept + len(dropped) == spark.read.parquet(f"{scratch}/policy_rows.parquet").count()


def test_dropped_claims_split_all_rows(spark, scratch):
    write_tables(spark, scratch)
    dropped = claim_queries.dropped_claim_rows(spark, scratch).collect()
    valid = claim_queries.valid_claims(spark, scratch).count()
    assert valid + len(dropped) == 11
    assert sorted((r.claim_id, r.reason) for r in dropped) == [
        ("C1", "duplicate_claim_id"), ("C10", "incomplete"), ("C3", "unknown_customer"), ("C5", "incomplete"),
        ("C6", "incomplete")]


def test_repeat_rows_expands_in_bounded_chunks(spark):
    from claimwise.operators.quality import repeat_rows
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5), ("d", 2500)], "k string, n long")
    counts = dict(repeat_rows(df, "n", chunk=7).groupBy("k").count().collect())
    assert counts == {"b": 1, "c": 5, "d": 2500}


def test_reports_from_a_prepared_layer_match(spark, scratch):
    import os
    from collections import Counter
    from claimwise.plans.inputs import Inputs
    from tests.conftest import data_dir
    folder = os.path.join(data_dir(), "sf0.001")
    raw = Inputs(spark, folder)
    layer = Inputs.prepare(spark, folder, f"{scratch}/layer")
    for name in ("rated", "claim_totals", "valid_claims", "clean_policies"):
        assert Counter(tuple(r) for r in getattr(layer, name).collect()) == \
            Counter(tuple(r) for r in getattr(raw, name).collect())
    for report in (claim_queries.claims_by_branch, claim_queries.policy_overview, policy_queries.top_premiums,
                   claim_queries.claims_with_risk, claim_queries.approx_heavy_claimants):
        assert Counter(tuple(r) for r in report(spark, layer).collect()) == \
            Counter(tuple(r) for r in report(spark, folder).collect())
