"""Odd message texts, and the count of messages in a drain of many batches (all messages are made up)."""

from __future__ import annotations

import json

import pytest

from claimwise.functions.messages import decode_messages
from claimwise.schemas import MESSAGE_SCHEMA
from claimwise.streaming.live import append_to

NESTED = '{"x":1.10,"y":[2.50,{"z":-3.0e5,"t":"4.0 \\"5.0"}]}'


def test_values_keep_their_text(spark):
    values = [f'{{"a":{NESTED},"b":1.10}}', '{"b" : -0.50 , "a":"\\u0031.10"}', '{"a":[1.0,"x"],"b":true}', '{"a":null,"b":{}} \n']
    rows = decode_messages(spark.createDataFrame([(v,) for v in values], "value string"), ["a", "b"], True).collect()
    assert [tuple(r) for r in rows] == [(NESTED, "1.10"), ("1.10", "-0.50"), ('[1.0,"x"]', "true"), ("", "{}")]


@pytest.mark.parametrize("value", [
    '{"a":{"x":{"y":1}}} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}],[{}', '{"a":1}] x [', '[1]', "1", "", '{"a":1'])
def test_anything_but_one_object_fails(spark, value):
    with pytest.raises(Exception, match="not a JSON object"):
        decode_messages(spark.createDataFrame([(value,)], "value string"), ["a"], False).collect()


def test_every_batch_is_counted(spark, scratch):
    rows = spark.range(0, 260, 1, 130).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", f"'{json.dumps({'a': 1})}' AS value")
    rows.write.parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    report = append_to(spark, stream, f"{scratch}/out", f"{scratch}/progress")
    assert [n for n in report.batches if n] == [2] * 130
    assert report.messages == spark.read.parquet(f"{scratch}/out").count() == 260
