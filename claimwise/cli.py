"""Command-line entry point: run one job against explicit locations.

    python -m claimwise premium --policy <path> --output <path>
    python -m claimwise risk --policy <path> --output <path>
    python -m claimwise rating --policy <path> --premium <path> --risk <path> --staging <path>
    python -m claimwise claims --policy <path> --chennai <p> --bangalore <p> --hyderabad <p> --mumbai <p> --output <path>
    python -m claimwise publish-policies --policy <path> --topic-folder <path>
    python -m claimwise publish-claims --chennai <p> --bangalore <p> --hyderabad <p> --mumbai <p> --topic-folder <path>
    python -m claimwise load --premium <path> --claims <path> --risk <path> --serving <path>
    python -m claimwise drain-policies --topic-folder <path> --raw <path> --progress <path>
    python -m claimwise drain-claims --topic-folder <path> --raw <path> --progress <path>

Every location may instead come from an environment variable (named in each
option's help); an unset location stops the job before it reads anything.
Inputs are Parquet unless `--format csv` is given. The job's counts are
printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from claimwise.plans import jobs, transfers
from claimwise.schemas import CLAIMS_TOPIC, POLICY_TOPIC
from claimwise.sources.topics import FolderTopic
from claimwise.streaming import drain

ENV = {
    "policy": "POLICY_INPUT_PATH",
    "output_premium": "PREMIUM_OUTPUT_PATH",
    "output_risk": "RISK_OUTPUT_PATH",
    "output_claims": "CLAIMS_OUTPUT_PATH",
    "chennai": "CLAIMS_CHENNAI_PATH",
    "bangalore": "CLAIMS_BANGALORE_PATH",
    "hyderabad": "CLAIMS_HYDERABAD_PATH",
    "mumbai": "CLAIMS_MUMBAI_PATH",
    "raw_policies": "RAW_POLICY_OUTPUT_PATH",
    "raw_claims": "RAW_CLAIMS_OUTPUT_PATH",
}


def _loc(value: str | None, env: str) -> str:
    return value or os.environ.get(env, "")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="claimwise", description="Run one claimwise job.")
    sub = p.add_subparsers(dest="job", required=True)
    for name, out_env in (("premium", ENV["output_premium"]), ("risk", ENV["output_risk"])):
        s = sub.add_parser(name)
        s.add_argument("--policy", help=f"policy export (or ${ENV['policy']})")
        s.add_argument("--output", help=f"result folder (or ${out_env})")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("rating")
    s.add_argument("--policy", help=f"policy export (or ${ENV['policy']})")
    s.add_argument("--premium", help=f"premium result folder (or ${ENV['output_premium']})")
    s.add_argument("--risk", help=f"risk result folder (or ${ENV['output_risk']})")
    s.add_argument("--staging", required=True, help="new folder for the rated rows")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("claims")
    s.add_argument("--policy", help=f"policy export (or ${ENV['policy']})")
    for city in ("chennai", "bangalore", "hyderabad", "mumbai"):
        s.add_argument(f"--{city}", help=f"{city} claim export (or ${ENV[city]})")
    s.add_argument("--output", help=f"result folder (or ${ENV['output_claims']})")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for name in ("publish-policies", "publish-claims"):
        s = sub.add_parser(name)
        if name == "publish-policies":
            s.add_argument("--policy", help=f"policy export (or ${ENV['policy']})")
        else:
            for city in ("chennai", "bangalore", "hyderabad", "mumbai"):
                s.add_argument(f"--{city}", help=f"{city} claim export (or ${ENV[city]})")
        s.add_argument("--topic-folder", required=True, help="folder holding the topic's Parquet log")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("load")
    for name in ("premium", "claims", "risk"):
        s.add_argument(f"--{name}", help=f"{name} result folder (or ${ENV[f'output_{name}']})")
    s.add_argument("--serving", required=True, help="folder holding the serving tables")
    for name, raw_env in (("drain-policies", ENV["raw_policies"]), ("drain-claims", ENV["raw_claims"])):
        s = sub.add_parser(name)
        s.add_argument("--topic-folder", required=True, help="folder holding the topic's Parquet log")
        s.add_argument("--raw", help=f"raw landing folder (or ${raw_env})")
        s.add_argument("--progress", required=True, help="checkpoint folder of the drain")
        s.add_argument("--max-messages", type=int, default=None, help="messages per batch at most")
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run the job named in `argv`; returns its counts."""
    a = parser().parse_args(argv)
    if a.job in ("premium", "risk"):
        fn = jobs.premium_job if a.job == "premium" else jobs.risk_job
        out_env = ENV["output_premium"] if a.job == "premium" else ENV["output_risk"]
        return fn(spark, _loc(a.policy, ENV["policy"]), _loc(a.output, out_env), a.format).counts
    if a.job == "rating":
        return jobs.rating_job(spark, _loc(a.policy, ENV["policy"]), _loc(a.premium, ENV["output_premium"]),
                               _loc(a.risk, ENV["output_risk"]), a.staging, a.format).counts
    if a.job == "publish-policies":
        return {"messages": transfers.publish_policy_export(
            spark, _loc(a.policy, ENV["policy"]), FolderTopic(a.topic_folder, POLICY_TOPIC), a.format)}
    if a.job == "load":
        results = {t: _loc(getattr(a, t), ENV[f"output_{t}"]) for t in ("premium", "claims", "risk")}
        return {f"{r.table}_inserted": r.inserted for r in transfers.load_result_folders(spark, results, a.serving)}
    if a.job in ("claims", "publish-claims"):
        branches = {f"claims_{c}": _loc(getattr(a, c), ENV[c]) for c in ("chennai", "bangalore", "hyderabad", "mumbai")}
    if a.job == "publish-claims":
        return {"messages": transfers.publish_branch_exports(
            spark, branches, FolderTopic(a.topic_folder, CLAIMS_TOPIC), a.format)}
    if a.job == "claims":
        return jobs.claims_job(spark, _loc(a.policy, ENV["policy"]), branches,
                               _loc(a.output, ENV["output_claims"]), a.format).counts
    if a.job == "drain-policies":
        report = drain.drain_policies(spark, FolderTopic(a.topic_folder, POLICY_TOPIC),
                                      _loc(a.raw, ENV["raw_policies"]), a.progress, a.max_messages)
    else:
        report = drain.drain_claims(spark, FolderTopic(a.topic_folder, CLAIMS_TOPIC),
                                    _loc(a.raw, ENV["raw_claims"]), a.progress, a.max_messages)
    return {"messages": report.messages, "batches": len(report.batches)}


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("claimwise").getOrCreate()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv)))


if __name__ == "__main__":
    main()
