"""CSV exports give the same results as Parquet; result folders round-trip."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwise.operators.policies import conform_policies
from claimwise.plans import jobs
from claimwise.schemas import CLAIMS_SCHEMA, PREMIUM_SCHEMA
from claimwise.sources.csv_files import read_parts, write_csv
from claimwise.sources.tables import TableFolder
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_exports_match_parquet(spark, scratch, folder):
    tables = TableFolder(spark, os.path.join(data_dir(), folder))
    write_csv(tables.policies(), f"{scratch}/policy_csv")
    branch_csv = {}
    for name, df in tables.branches().items():
        branch_csv[name] = f"{scratch}/{name}_csv"
        write_csv(df, branch_csv[name])
    jobs.premium_job(spark, f"{scratch}/policy_csv", f"{scratch}/premium_csv", fmt="csv")
    jobs.premium_job(spark, tables.path("policy_rows"), f"{scratch}/premium_pq")
    assert _rows(read_parts(spark, f"{scratch}/premium_csv", PREMIUM_SCHEMA)) == \
        _rows(read_parts(spark, f"{scratch}/premium_pq", PREMIUM_SCHEMA))
    csv_report = jobs.claims_job(spark, f"{scratch}/policy_csv", branch_csv, f"{scratch}/claims_csv", fmt="csv")
    pq_report = jobs.claims_job(spark, tables.path("policy_rows"), tables.branch_paths(), f"{scratch}/claims_pq")
    assert _rows(read_parts(spark, f"{scratch}/claims_csv", CLAIMS_SCHEMA)) == \
        _rows(read_parts(spark, f"{scratch}/claims_pq", CLAIMS_SCHEMA))
    assert csv_report.counts == pq_report.counts


def test_missing_result_folder_reads_as_empty(spark, scratch):
    assert read_parts(spark, f"{scratch}/never-written", PREMIUM_SCHEMA).count() == 0


def test_absent_optional_columns_become_nulls(spark):
    df = spark.createDataFrame([(1, 30, 1, "1-2 Year", "No", 100.0)],
                               "id bigint, Age int, Previously_Insured int, Vehicle_Age string, "
                               "Vehicle_Damage string, Annual_Premium double")
    out = conform_policies(df).first()
    assert out.Response is None and out.Gender is None and out.Annual_Premium == 100.0


def test_text_with_quotes_commas_and_spaces_survives(spark, scratch):
    # Made-up free text with quotes, a comma and trailing spaces.
    df = spark.createDataFrame([("a \"b\", c", " Yes ", "")], "x string, y string, z string")
    write_csv(df, f"{scratch}/t")
    back = read_parts(spark, f"{scratch}/t", df.schema).select(F.col("x"), F.col("y")).first()
    assert back.x == 'a "b", c' and back.y == " Yes "


def test_exports_with_other_column_types_are_conformed(spark, scratch):
    from claimwise.plans import policy_queries
    from tests.rows import EDGE_POLICIES, POLICY_DDL, write_tables
    write_tables(spark, f"{scratch}/a")
    # The same made-up rows, with Age and Previously_Insured stored as BIGINT.
    drifted = spark.createDataFrame(EDGE_POLICIES, POLICY_DDL)
    drifted = drifted.withColumn("Age", F.col("Age").cast("bigint")) \
        .withColumn("Previously_Insured", F.col("Previously_Insured").cast("bigint"))
    write_tables(spark, f"{scratch}/b", policies=drifted)
    assert dict(spark.read.parquet(f"{scratch}/b/policy_rows.parquet").dtypes)["Age"] == "bigint"
    assert _rows(policy_queries.rating_job(spark, f"{scratch}/a")) == \
        _rows(policy_queries.rating_job(spark, f"{scratch}/b"))
