"""Landing topic messages as typed rows while setting bad ones aside.

A drain stops at the first message that it can't read, and all later ones wait
behind it. Screening lands what can be used and appends every other message,
unchanged and with a reason, to a quarantine folder, from where it can be
mended and published again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.messages import try_decode_messages
from claimwise.functions.missing import any_missing
from claimwise.functions.typing import CLAIM_LOAD_TYPES, POLICY_LOAD_TYPES, any_unconvertible, try_typed_columns
from claimwise.schemas import CLAIM_REQUIRED, MESSAGE_SCHEMA, POLICY_REQUIRED
from claimwise.streaming.runner import StreamReport, run_available

POSITION = ("topic", "partition", "offset", "timestamp")
QUARANTINE_SCHEMA = T.StructType([*[MESSAGE_SCHEMA[c] for c in POSITION], T.StructField("reason", T.StringType()),
                                  MESSAGE_SCHEMA["value"]])


@dataclass(frozen=True)
class Rules:
    """What a topic's messages must hold: the type of each field, those required, and if other keys are refused."""
    types: dict[str, T.DataType]
    required: list[str]
    strict: bool

    @property
    def row_schema(self) -> T.StructType:
        return T.StructType([*[MESSAGE_SCHEMA[c] for c in POSITION],
                             *[T.StructField(name, dtype) for name, dtype in self.types.items()]])


POLICY_RULES = Rules(POLICY_LOAD_TYPES, POLICY_REQUIRED, strict=False)
CLAIM_RULES = Rules(CLAIM_LOAD_TYPES, CLAIM_REQUIRED, strict=True)


def screened(messages: DataFrame, rules: Rules) -> DataFrame:
    """Each message's position, `value` and typed fields, with the first `reason` why it can't be used, or null.

    The reasons, in this order: 'not_an_object', 'unknown_key', 'incomplete' (a required field is missing, null or
    empty) and 'bad_number' (the text of a field does not convert to its type)."""
    texts = try_decode_messages(messages, list(rules.types), rules.strict, POSITION)
    reason = F.coalesce("reason", F.when(any_missing(texts, rules.required), "incomplete")
                        .when(any_unconvertible(rules.types), "bad_number"))
    return texts.select(*POSITION, "value", reason.alias("reason"), *try_typed_columns(rules.types))


def screen_topic(spark: SparkSession, topic, rules: Rules, rows_path: str, quarantine_path: str, checkpoint_path: str,
                 max_messages: int | None = None) -> StreamReport:
    """Land the usable messages that arrived since the last run at `rows_path` and append all others to the quarantine.

    Every batch has its own folder in both places. A batch that was cut short runs again as a whole and replaces
    what it left there, so each message ends up in one of the two, once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            usable = batch.filter(F.col("reason").isNull()).select(*rules.row_schema.fieldNames())
            usable.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
            unusable = batch.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
            unusable.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    rows = screened(topic.read_stream(spark, max_messages), rules)
    return run_available(spark, lambda trigger: trigger(
        rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)).start())


def read_rows(spark: SparkSession, path: str, rules: Rules) -> DataFrame:
    """The typed rows landed at `path`."""
    return spark.read.schema(rules.row_schema).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The messages set aside at `path`, each with its reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
