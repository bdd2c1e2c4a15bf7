"""Moving whole exports into topics and result folders into the serving tables, by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators.claims import stack_branches
from claimwise.operators.serving import LoadReport, ServingTable, load_in_order
from claimwise.plans.topic_queries import publish_rows
from claimwise.schemas import (
    BRANCH_TABLES, CLAIM_COLUMNS, CLAIMS_SCHEMA, POLICY_COLUMNS, PREMIUM_SCHEMA, RISK_SCHEMA, text_schema,
)
from claimwise.sources.csv_files import read_csv, read_parts

# Serving tables in loading order: name, key and columns.
SERVED = [("premium", "id", PREMIUM_SCHEMA), ("claims", "customer_id", CLAIMS_SCHEMA), ("risk", "id", RISK_SCHEMA)]


def _export(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """An export as stored; CSV fields stay text, so messages carry them unchanged."""
    return read_csv(spark, path, multiline=True) if fmt == "csv" else spark.read.parquet(path)


def publish_policy_export(spark: SparkSession, path: str, topic, fmt: str = "parquet") -> int:
    """Publish every row of the policy export; returns the number of messages."""
    if not path:
        raise ValueError("policy location unset")
    return publish_rows(_export(spark, path, fmt).select(*POLICY_COLUMNS), POLICY_COLUMNS, topic)


def publish_branch_exports(spark: SparkSession, paths: dict[str, str], topic, fmt: str = "parquet") -> int:
    """Publish every row of the four branch exports; nothing is sent if a location is unset."""
    unset = [name for name in BRANCH_TABLES if not paths.get(name)]
    if unset:
        raise ValueError(f"branch location unset: {', '.join(unset)}")
    stacked = stack_branches({name: _export(spark, paths[name], fmt) for name in BRANCH_TABLES})
    return publish_rows(stacked, CLAIM_COLUMNS, topic)


def load_result_folders(spark: SparkSession, results: dict[str, str], serving_folder: str) -> list[LoadReport]:
    """Insert the premium, claims and risk results, in this order, into the tables under `serving_folder`.

    Keys that a table already holds are left as they are, so a repeated load inserts nothing."""
    unset = [name for name, _, _ in SERVED if not results.get(name)] + ([] if serving_folder else ["serving folder"])
    if unset:
        raise ValueError(f"location unset: {', '.join(unset)}")
    return load_in_order(spark, [
        (ServingTable(name, key, schema, f"{serving_folder.rstrip('/')}/{name}"),
         lambda name=name, schema=schema: read_parts(spark, results[name], text_schema(schema.fieldNames())))
        for name, key, schema in SERVED])
