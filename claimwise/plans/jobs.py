"""The three result jobs: premium, risk and claim totals, from export to CSV folder.

Each job is one Spark action: row counts of the stages are gathered with
`DataFrame.observe` while the result is written, never by extra passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.operators import claims as claim_ops
from claimwise.operators import policies as policy_ops
from claimwise.operators.rating import price_premiums, rate_policies, score_risk
from claimwise.functions.typing import typed_claim_columns, typed_policy_columns
from claimwise.operators.quality import require_columns
from claimwise.schemas import (
    BRANCH_TABLES, CLAIM_REQUIRED, CLAIMS_OUTPUT, POLICY_COLUMNS, POLICY_REQUIRED, POLICY_TYPES, PREMIUM_OUTPUT,
    RISK_OUTPUT,
)
from claimwise.sources.csv_files import read_csv, write_csv


@dataclass
class JobReport:
    """Stage row counts of one run, and the folders it wrote."""
    counts: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _require(**locations) -> None:
    unset = [k for k, v in locations.items() if not v]
    if unset:
        raise ValueError(f"location unset: {', '.join(unset)}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", kind: str = "policy") -> DataFrame:
    """An input export: Parquet as stored, or CSV with a header.

    CSV fields are read as text by header name (no inference pass) and then
    converted to the export's types; text that does not convert fails the job.
    `kind` is 'policy' or 'claim'.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        text = read_csv(spark, path)
        if kind == "claim":
            require_columns(text, CLAIM_REQUIRED, path)
            return text.select(*typed_claim_columns(T.DoubleType()))
        present = [c for c in POLICY_COLUMNS if c in text.columns]
        require_columns(text, POLICY_REQUIRED, path)
        # Export types: the premium stays DOUBLE, so 'NaN' counts as missing.
        return text.select(*typed_policy_columns(present, POLICY_TYPES))
    raise ValueError(f"unsupported input format {fmt!r}")


def premium_job(spark: SparkSession, policy_path: str, output_path: str, fmt: str = "parquet") -> JobReport:
    """Price every cleaned policy and write id, Base_Premium, Final_Premium, Premium_Status."""
    _require(policy_path=policy_path, output_path=output_path)
    policies = policy_ops.conform_policies(read_table(spark, policy_path, fmt), "policy export")
    cleaned, c_obs = _counted(policy_ops.clean_policies(policies), "policies_cleaned")
    out, o_obs = _counted(price_premiums(cleaned).select(*PREMIUM_OUTPUT), "premium_rows")
    write_csv(out, output_path)
    return JobReport({"policies_cleaned": c_obs.get["rows"], "premium_rows": o_obs.get["rows"]},
                     {"premium": output_path})


def risk_job(spark: SparkSession, policy_path: str, output_path: str, fmt: str = "parquet") -> JobReport:
    """Score every cleaned policy and write id, Risk_Score, Risk_Level."""
    _require(policy_path=policy_path, output_path=output_path)
    policies = policy_ops.conform_policies(read_table(spark, policy_path, fmt), "policy export")
    cleaned, c_obs = _counted(policy_ops.clean_policies(policies), "policies_cleaned")
    out, o_obs = _counted(score_risk(cleaned).select(*RISK_OUTPUT), "risk_rows")
    write_csv(out, output_path)
    return JobReport({"policies_cleaned": c_obs.get["rows"], "risk_rows": o_obs.get["rows"]},
                     {"risk": output_path})


def rating_job(spark: SparkSession, policy_path: str, premium_path: str, risk_path: str,
               staging_path: str, fmt: str = "parquet") -> JobReport:
    """Price and score from one cleaning; write both results.

    The rated rows are written once to `staging_path`, a new location
    (Parquet, durable, so a lost executor does not recompute the cleaning),
    and both CSV results are projections of that table, so they hold the
    same ids.
    """
    _require(policy_path=policy_path, premium_path=premium_path, risk_path=risk_path,
             staging_path=staging_path)
    policies = policy_ops.conform_policies(read_table(spark, policy_path, fmt), "policy export")
    cleaned, c_obs = _counted(policy_ops.clean_policies(policies), "policies_cleaned")
    rated, r_obs = _counted(rate_policies(cleaned), "rated_rows")
    rated.write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    write_csv(staged.select(*PREMIUM_OUTPUT), premium_path)
    write_csv(staged.select(*RISK_OUTPUT), risk_path)
    n = r_obs.get["rows"]
    return JobReport({"policies_cleaned": c_obs.get["rows"], "premium_rows": n, "risk_rows": n},
                     {"premium": premium_path, "risk": risk_path, "rated": staging_path})


def claims_job(spark: SparkSession, policy_path: str, branch_paths: dict[str, str], output_path: str,
               fmt: str = "parquet") -> JobReport:
    """Stack the branch exports, clean, validate against policy ids, total per customer."""
    _require(policy_path=policy_path, output_path=output_path)
    missing = [name for name in BRANCH_TABLES if not branch_paths.get(name)]
    if missing:
        raise ValueError(f"branch location unset: {', '.join(missing)}")
    frames = {name: read_table(spark, branch_paths[name], fmt, "claim") for name in BRANCH_TABLES}
    stacked = claim_ops.stack_branches(frames)
    cleaned, c_obs = _counted(claim_ops.clean_claims(stacked), "claims_cleaned")
    ids = policy_ops.policy_ids(read_table(spark, policy_path, fmt))
    totals = claim_ops.claim_totals(cleaned, ids)
    obs = Observation("claims_valid")
    totals = totals.observe(obs, F.sum("claim_count").alias("valid"), F.count(F.lit(1)).alias("customers"))
    write_csv(totals.select(*CLAIMS_OUTPUT), output_path)
    m = obs.get
    return JobReport({"claims_cleaned": c_obs.get["rows"], "claims_valid": int(m["valid"] or 0),
                      "claim_customers": m["customers"]}, {"claims": output_path})
