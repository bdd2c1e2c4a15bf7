"""The shared cleaned policy set and what cleaning discards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.missing import any_missing
from claimwise.functions.typing import money
from claimwise.operators.quality import (
    conform_type, discarded_copies, drop_incomplete, first_per_key, repeat_rows, require_columns,
)
from claimwise.schemas import POLICY_COLUMNS, POLICY_ORDER, POLICY_REQUIRED, POLICY_TYPES


def conform_policies(raw: DataFrame, table: str = "policy export") -> DataFrame:
    """Check the required names, then select the twelve export columns by name.

    An optional column the export lacks is added as nulls of its type; a
    column stored with another type is cast to the declared one.
    """
    require_columns(raw, POLICY_REQUIRED, table)
    return raw.select(*[conform_type(raw, c, POLICY_TYPES[c]) if c in raw.columns
                        else F.lit(None).cast(POLICY_TYPES[c]).alias(c) for c in POLICY_COLUMNS])


def complete_policies(policies: DataFrame) -> DataFrame:
    """Rows whose six required fields are all present; repeats stay."""
    return drop_incomplete(policies, POLICY_REQUIRED)


def clean_policies(policies: DataFrame) -> DataFrame:
    """Complete rows only, then one row per id chosen by POLICY_ORDER.

    Incomplete rows are dropped first, so an id keeps a row whenever it has a
    complete copy. Annual_Premium becomes DECIMAL(12,2), rounded half up.
    """
    kept = first_per_key(complete_policies(policies), "id", POLICY_ORDER)
    return kept.withColumn("Annual_Premium", money(F.col("Annual_Premium"), "Annual_Premium"))


def dropped_policies(policies: DataFrame) -> DataFrame:
    """Every row cleaning discards, with `reason` 'incomplete' or 'duplicate_id'."""
    flagged = policies.withColumn("_incomplete", any_missing(policies, POLICY_REQUIRED))
    incomplete = flagged.filter(F.col("_incomplete")).drop("_incomplete").withColumn("reason", F.lit("incomplete"))
    complete = flagged.filter(~F.col("_incomplete")).drop("_incomplete")
    duplicates = repeat_rows(discarded_copies(complete, "id", POLICY_ORDER), "_n").drop("_n")
    return incomplete.unionByName(duplicates.withColumn("reason", F.lit("duplicate_id")))


def policy_ids(policies: DataFrame) -> DataFrame:
    """Distinct non-null ids of every policy row, complete or not."""
    return policies.select("id").filter(F.col("id").isNotNull()).distinct()
