"""Lazily built frames that several queries share, for one table folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import claims as claim_ops
from claimwise.operators import policies as policy_ops
from claimwise.operators.rating import rate_policies
from claimwise.sources.tables import TableFolder


# Shared frames that a prepared layer stores, by attribute name.
LAYER = ("clean_policies", "rated", "policy_ids", "clean_claims", "valid_claims", "claim_totals")


class Inputs:
    """Derived frames over one folder of exports. Nothing runs until an action.

    `Inputs.prepare` writes the shared frames once as Parquet (a prepared
    layer) and returns Inputs that read them, so many reports over the same
    exports clean and validate the data once instead of once per report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = TableFolder(spark, folder)

    @classmethod
    def prepare(cls, spark: SparkSession, folder: str, layer: str) -> "Inputs":
        """Write the shared frames under the new location `layer`; return Inputs reading them."""
        fresh = cls(spark, folder)
        for name in LAYER:
            getattr(fresh, name).write.parquet(f"{layer}/{name}")
        return cls.from_layer(spark, folder, layer)

    @classmethod
    def from_layer(cls, spark: SparkSession, folder: str, layer: str) -> "Inputs":
        """Inputs whose shared frames come from a layer written by `prepare`."""
        inputs = cls(spark, folder)
        for name in LAYER:
            inputs.__dict__[name] = spark.read.parquet(f"{layer}/{name}")
        return inputs

    @cached_property
    def raw_policies(self) -> DataFrame:
        return policy_ops.conform_policies(self.tables.policies(), "policy_rows")

    @cached_property
    def clean_policies(self) -> DataFrame:
        return policy_ops.clean_policies(self.raw_policies)

    @cached_property
    def rated(self) -> DataFrame:
        """id, Base_Premium, Final_Premium, Premium_Status, Risk_Score, Risk_Level."""
        return rate_policies(self.clean_policies)

    @cached_property
    def policy_ids(self) -> DataFrame:
        return policy_ops.policy_ids(self.tables.policies())

    @cached_property
    def stacked_claims(self) -> DataFrame:
        return claim_ops.stack_branches(self.tables.branches())

    @cached_property
    def tagged_claims(self) -> DataFrame:
        """Stacked claims with `source_table` naming each row's export."""
        return claim_ops.stack_branches(self.tables.branches(), source_column="source_table")

    @cached_property
    def clean_claims(self) -> DataFrame:
        return claim_ops.clean_claims(self.stacked_claims)

    @cached_property
    def valid_claims(self) -> DataFrame:
        return claim_ops.valid_claims(self.clean_claims, self.policy_ids)

    @cached_property
    def claim_totals(self) -> DataFrame:
        """customer_id, Total_Claim_Amount, claim_count for customers with valid claims."""
        return claim_ops.claim_totals(self.clean_claims, self.policy_ids)


def inputs_for(spark: SparkSession, source) -> Inputs:
    """`source` as Inputs: a table folder, or Inputs already built (e.g. from a prepared layer)."""
    return source if isinstance(source, Inputs) else Inputs(spark, source)
