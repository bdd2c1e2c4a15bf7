"""Named queries that load results into the serving tables or correct them, and the full refresh.

The stored rows of each serving table are the given `*_served` tables;
inserts go to a fresh folder per run, so the given tables are never modified.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.serving import LoadReport, ServingTable, load_in_order
from claimwise.plans import jobs
from claimwise.plans.topic_queries import (
    claims_topic, land_claims, land_policies, policy_topic, premium_from_topic, publish_rows,
)
from claimwise.schemas import (
    CLAIM_COLUMNS, CLAIMS_SCHEMA, CLAIMS_TOPIC, POLICY_COLUMNS, POLICY_TOPIC, PREMIUM_SCHEMA, RISK_SCHEMA,
    text_schema,
)
from claimwise.operators.claims import stack_branches
from claimwise.settings import run_folder
from claimwise.sources.csv_files import read_parts
from claimwise.sources.tables import TableFolder
from claimwise.sources.topics import FolderTopic

REPORT_SCHEMA = "target_table string, offered bigint, inserted bigint"


def serving_tables(tables: TableFolder, work: str) -> dict[str, ServingTable]:
    """The three serving tables over their stored rows, inserting under `work`."""
    return {
        "premium": ServingTable("premium", "id", PREMIUM_SCHEMA, f"{work}/served-premium",
                                tables.path("premium_served")),
        "claims": ServingTable("claims", "customer_id", CLAIMS_SCHEMA, f"{work}/served-claims",
                               tables.path("claim_totals_served")),
        "risk": ServingTable("risk", "id", RISK_SCHEMA, f"{work}/served-risk", tables.path("risk_served")),
    }


def result_text(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A result folder's part files as text, to be converted by the load."""
    return read_parts(spark, folder, text_schema(schema.fieldNames()))


def _load_one(spark: SparkSession, folder: str, which: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    work = run_folder(spark, f"load-{which}")
    policy = tables.path("policy_rows")
    if which == "premium":
        jobs.premium_job(spark, policy, f"{work}/premium")
        schema = PREMIUM_SCHEMA
    elif which == "risk":
        jobs.risk_job(spark, policy, f"{work}/risk")
        schema = RISK_SCHEMA
    else:
        jobs.claims_job(spark, policy, tables.branch_paths(), f"{work}/claims")
        schema = CLAIMS_SCHEMA
    table = serving_tables(tables, work)[which]
    table.load(spark, result_text(spark, f"{work}/{which}", schema))
    return table.read(spark)


def load_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Load the premium result into the premium table; return its content after the load."""
    return _load_one(spark, folder, "premium")


def load_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Load the claim totals into the claims table; return its content after the load."""
    return _load_one(spark, folder, "claims")


def load_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Load the risk result into the risk table; return its content after the load."""
    return _load_one(spark, folder, "risk")


def load_results(spark: SparkSession, tables: TableFolder, results: dict[str, str], work: str) -> list[LoadReport]:
    """Load premium, then claims, then risk from their result folders."""
    serving = serving_tables(tables, work)
    schemas = {"premium": PREMIUM_SCHEMA, "claims": CLAIMS_SCHEMA, "risk": RISK_SCHEMA}
    order = ["premium", "claims", "risk"]
    return load_in_order(spark, [(serving[t], (lambda t=t: result_text(spark, results[t], schemas[t])))
                                 for t in order])


def compute_results(spark: SparkSession, tables: TableFolder, work: str) -> dict[str, jobs.JobReport]:
    """Premium and risk from one cleaning, and the claim totals, into `work`."""
    policy = tables.path("policy_rows")
    staging = f"{work}/rated-{uuid.uuid4().hex[:12]}"
    rating = jobs.rating_job(spark, policy, f"{work}/premium", f"{work}/risk", staging)
    claims = jobs.claims_job(spark, policy, tables.branch_paths(), f"{work}/claims")
    return {"rating": rating, "claims": claims}


def _reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.offered, r.inserted) for r in reports], REPORT_SCHEMA)


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three results and load them in order; one report row per table."""
    tables = TableFolder(spark, folder)
    work = run_folder(spark, "load-all")
    compute_results(spark, tables, work)
    results = {t: f"{work}/{t}" for t in ("premium", "claims", "risk")}
    return _reports_frame(spark, load_results(spark, tables, results, work))


def sync_results(spark: SparkSession, serving: dict[str, ServingTable], results: dict[str, str]) -> DataFrame:
    """Bring premium, then claims, then risk up to date with their result folders; one row per changed key.

    Each table changes as a whole; a failure leaves it and those after it as they were."""
    changes = []
    for name, schema in (("premium", PREMIUM_SCHEMA), ("claims", CLAIMS_SCHEMA), ("risk", RISK_SCHEMA)):
        changed = serving[name].sync(spark, result_text(spark, results[name], schema))
        changes.append(changed.select(F.lit(name).alias("target_table"), F.col(serving[name].key).alias("id"), "change"))
    return reduce(DataFrame.unionByName, changes)


def sync_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three results and correct the serving tables by them, keeping the rows replaced."""
    tables = TableFolder(spark, folder)
    work = run_folder(spark, "sync")
    compute_results(spark, tables, work)
    return sync_results(spark, serving_tables(tables, work), {t: f"{work}/{t}" for t in ("premium", "claims", "risk")})


def load_premium_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Price policies landed from the topic and add the new ones to the premium table."""
    tables = TableFolder(spark, folder)
    work = run_folder(spark, "load-premium-topic")
    offered = premium_from_topic(spark, folder)
    table = serving_tables(tables, work)["premium"]
    table.load(spark, offered)
    return table.read(spark)


def refresh(spark: SparkSession, tables: TableFolder, work: str, drain_from: dict | None = None) -> dict:
    """The documented flow: publish both exports, land both topics, compute, load.

    Exports are published to folder topics under `work`; the drains read those
    topics unless `drain_from` names other topics ('policy', 'claims'). Any
    failure stops the later steps. Returns every transfer count.
    """
    publish_to = {"policy": FolderTopic(f"{work}/topic-policy", POLICY_TOPIC),
                  "claims": FolderTopic(f"{work}/topic-claims", CLAIMS_TOPIC)}
    drain_from = drain_from or publish_to
    counts = {
        "policies_published": publish_rows(tables.policies().select(*POLICY_COLUMNS), POLICY_COLUMNS,
                                           publish_to["policy"]),
        "claims_published": publish_rows(stack_branches(tables.branches()), CLAIM_COLUMNS, publish_to["claims"]),
    }
    counts["policies_landed"] = land_policies(spark, drain_from["policy"], work)[1].messages
    counts["claims_landed"] = land_claims(spark, drain_from["claims"], work)[1].messages
    compute_results(spark, tables, work)
    results = {t: f"{work}/{t}" for t in ("premium", "claims", "risk")}
    reports = load_results(spark, tables, results, work)
    for r in reports:
        counts[f"{r.table}_offered"] = r.offered
        counts[f"{r.table}_inserted"] = r.inserted
    counts["_reports"] = reports
    return counts


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole flow and return what each serving table load did."""
    counts = refresh(spark, TableFolder(spark, folder), run_folder(spark, "refresh"))
    return _reports_frame(spark, counts["_reports"])


TRANSFERS = ["policies_published", "claims_published", "policies_landed", "claims_landed",
             "premium_offered", "claims_offered", "risk_offered",
             "premium_inserted", "claims_inserted", "risk_inserted"]


def transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows moved by each transfer: published, landed from the topics, offered and inserted."""
    drain_from = {"policy": policy_topic(folder), "claims": claims_topic(folder)}
    counts = refresh(spark, TableFolder(spark, folder), run_folder(spark, "transfers"), drain_from)
    return spark.createDataFrame([(t, int(counts[t])) for t in TRANSFERS], "transfer string, row_count bigint")
