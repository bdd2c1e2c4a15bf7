"""Failure paths: missing columns, bad messages, strict keys, failed loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise.functions.messages import decode_messages
from claimwise.operators.claims import stack_branches
from claimwise.operators.quality import MissingColumnsError, require_columns
from claimwise.operators.serving import ServingTable, load_in_order
from claimwise.plans import jobs
from claimwise.schemas import CLAIMS_TOPIC, PREMIUM_SCHEMA, RISK_SCHEMA
from claimwise.sources.topics import FolderTopic
from tests.rows import CLAIM_DDL, EDGE_CLAIMS, write_tables


def test_missing_policy_columns_named_together(spark):
    df = spark.createDataFrame([(1, 2)], "id bigint, age int")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["id", "Age", "Vehicle_Age"], "policy export")
    assert err.value.missing == ["Age", "Vehicle_Age"]
    assert "Age" in str(err.value) and "Vehicle_Age" in str(err.value)


def test_premium_job_fails_before_writing(spark, scratch):
    spark.createDataFrame([(1, 30)], "id bigint, age int").write.parquet(f"{scratch}/p.parquet")
    with pytest.raises(MissingColumnsError):
        jobs.premium_job(spark, f"{scratch}/p.parquet", f"{scratch}/out")
    with pytest.raises(ValueError):
        jobs.premium_job(spark, f"{scratch}/p.parquet", "")


def test_branch_file_lacking_a_column_is_named(spark):
    good = spark.createDataFrame(EDGE_CLAIMS["claims_chennai"], CLAIM_DDL)
    bad = good.drop("branch")
    with pytest.raises(MissingColumnsError) as err:
        stack_branches({"claims_chennai": good, "claims_mumbai": bad})
    assert err.value.table == "claims_mumbai" and err.value.missing == ["branch"]


def test_claims_job_needs_every_branch_location(spark, scratch):
    write_tables(spark, scratch)
    paths = {f"claims_{b}": f"{scratch}/claims_{b}.parquet" for b in ("chennai", "bangalore", "hyderabad")}
    with pytest.raises(ValueError, match="claims_mumbai"):
        jobs.claims_job(spark, f"{scratch}/policy_rows.parquet", paths, f"{scratch}/out")


def _topic_with(spark, folder, values):
    topic = FolderTopic(f"{folder}/log", CLAIMS_TOPIC)
    topic.publish(spark.createDataFrame([(v,) for v in values], "value string"))
    return topic


# A made-up claim message used to build test topics.
GOOD = '{"claim_id": "C1", "customer_id": "1", "claim_amount": "1.5", "claim_date": "2024-01-01", ' \
       '"claim_status": "Approved", "branch": "Chennai"}'


def test_unquoted_values_keep_their_text(spark):
    """Made-up messages with numbers, containers and digits inside strings."""
    values = ['{"a": 1.10, "b": "x: 2.50 \\"3.0\\"", "c": 12345678901234567.89}',
              ' {"a":-1234567890123456789012,"b":[1, "]"],"c":1E5} ',
              '{"b": {"z": "}", "y": 1}, "a": 7.00, "c": true}', '{"a": null, "c": "é\\n0.10"}', "{}"]
    rows = decode_messages(spark.createDataFrame([(v,) for v in values], "value string"), ["a", "b", "c"], True)
    assert [tuple(r) for r in rows.collect()] == [
        ("1.10", 'x: 2.50 "3.0"', "12345678901234567.89"),
        ("-1234567890123456789012", '[1,"]"]', "1E5"),
        ("7.00", '{"z":"}","y":1}', "true"), ("", "", "é\n0.10"), ("", "", "")]


@pytest.mark.parametrize("after", [" x", '{"a": "2"}', "}", ","])
def test_text_after_the_object_fails(spark, after):
    """Made-up broken messages."""
    messages = spark.createDataFrame([('{"a": "1}", "b": {"c": 1}}' + after,)], "value string")
    with pytest.raises(Exception, match="not a JSON object"):
        decode_messages(messages, ["a"], False).collect()


def _exists(spark, path):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def test_insert_if_absent_keeps_stored_rows(spark, scratch):
    spark.createDataFrame([(1, 1.50)], "customer_id bigint, Total_Claim_Amount double") \
        .select("customer_id", F.col("Total_Claim_Amount").cast("decimal(12,2)")).write.parquet(f"{scratch}/stored")
    from claimwise.schemas import CLAIMS_SCHEMA
    table = ServingTable("claims", "customer_id", CLAIMS_SCHEMA, f"{scratch}/inserts", f"{scratch}/stored")
    offered = spark.createDataFrame([("1", "9.00"), ("2", "2.00")], "customer_id string, Total_Claim_Amount string")
    report = table.load(spark, offered)
    assert (report.offered, report.inserted) == (2, 1)
    assert sorted((r[0], str(r[1])) for r in table.read(spark).collect()) == [(1, "1.50"), (2, "2.00")]
    again = table.load(spark, offered)
    assert again.inserted == 0 and table.read(spark).count() == 2


def test_failed_load_changes_nothing_and_stops_later_tables(spark, scratch):
    premium = ServingTable("premium", "id", PREMIUM_SCHEMA, f"{scratch}/premium")
    risk = ServingTable("risk", "id", RISK_SCHEMA, f"{scratch}/risk")
    claims_bad = ServingTable("claims", "id", RISK_SCHEMA, f"{scratch}/claims")
    good_premium = spark.createDataFrame([("1", "1.00", "1.00", "Normal")],
                                         "id string, Base_Premium string, Final_Premium string, Premium_Status string")
    bad_risk = spark.createDataFrame([("1", "x", "Low"), ("2", "10", "Low")],
                                     "id string, Risk_Score string, Risk_Level string")
    good_risk = spark.createDataFrame([("1", "10", "Low")], "id string, Risk_Score string, Risk_Level string")
    with pytest.raises(Exception) as err:
        load_in_order(spark, [(premium, lambda: good_premium), (claims_bad, lambda: bad_risk),
                              (risk, lambda: good_risk)])
    assert [r.table for r in err.value.reports] == ["premium"]
    assert premium.read(spark).count() == 1
    assert claims_bad.read(spark).count() == 0
    assert risk.read(spark).count() == 0
