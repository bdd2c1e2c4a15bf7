"""Branch claim exports: stacking, cleaning, validation and totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.dates import calendar_date
from claimwise.functions.missing import any_missing
from claimwise.functions.typing import money
from claimwise.operators.quality import (
    conform_type, discarded_copies, drop_incomplete, first_per_key, repeat_rows, require_columns,
)
from claimwise.operators.skew import DEFAULT_HOT_ROWS, salted_join
from claimwise.schemas import CLAIM_COLUMNS, CLAIM_ORDER, CLAIM_REQUIRED, CLAIM_TYPES


def stack_branches(frames: dict[str, DataFrame], source_column: str | None = None) -> DataFrame:
    """Union all branch exports by column name, repeats kept.

    Each table is checked on its own first, so a bad file is named in the
    error; columns are then selected by name, so a file with another column
    order lines up, and cast to the declared types where a file stores them
    differently. With `source_column`, each row carries its table name.
    """
    if not frames:
        raise ValueError("no branch claim tables given")
    parts = []
    for name, df in frames.items():
        if df is None:
            raise ValueError(f"branch location for {name} is unset")
        require_columns(df, CLAIM_REQUIRED, name)
        cols = [conform_type(df, c, CLAIM_TYPES[c]) for c in CLAIM_COLUMNS]
        if source_column:
            cols = [F.lit(name).alias(source_column)] + cols
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def complete_claims(stacked: DataFrame) -> DataFrame:
    return drop_incomplete(stacked, CLAIM_REQUIRED)


def clean_claims(stacked: DataFrame) -> DataFrame:
    """Complete rows, then one row per exact claim_id by CLAIM_ORDER; money exact."""
    kept = first_per_key(complete_claims(stacked.select(*CLAIM_COLUMNS)), "claim_id", CLAIM_ORDER)
    return kept.withColumn("claim_amount", money(F.col("claim_amount"), "claim_amount"))


def customer_ids(policy_ids: DataFrame) -> DataFrame:
    return policy_ids.select(F.col("id").alias("customer_id"))


def valid_claims(clean: DataFrame, policy_ids: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Cleaned claims whose customer_id is a policy id (semi-join, skew-safe)."""
    return salted_join(clean, customer_ids(policy_ids), "customer_id", "left_semi", hot_rows)


def orphan_claims(clean: DataFrame, policy_ids: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Cleaned claims whose customer_id matches no policy (anti-join, skew-safe)."""
    return salted_join(clean, customer_ids(policy_ids), "customer_id", "left_anti", hot_rows)


def per_customer(clean: DataFrame, policy_ids: DataFrame, *group_by: str, **aggs) -> DataFrame:
    """Aggregate cleaned claims per customer (and `group_by`) *before* validating.

    Validity depends only on customer_id, so aggregating first lets Spark
    combine each customer's rows map-side; the semi-join then sees one row per
    customer and group, and a hot customer no longer lands in one task.
    """
    grouped = clean.groupBy("customer_id", *group_by).agg(*[v.alias(k) for k, v in aggs.items()])
    return grouped.join(customer_ids(policy_ids), "customer_id", "left_semi")


def claim_totals(clean: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """customer_id, Total_Claim_Amount (DECIMAL(12,2)) and claim_count per valid customer."""
    agg = per_customer(clean, policy_ids, total=F.sum("claim_amount"), claim_count=F.count(F.lit(1)))
    return agg.select("customer_id", money(F.col("total"), "Total_Claim_Amount").alias("Total_Claim_Amount"), "claim_count")


def dropped_claims(tagged: DataFrame, policy_ids: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Branch rows that never reach the totals, with `reason`.

    `tagged` is the stacked exports with a `source_table` column. Reasons:
    'incomplete', 'duplicate_claim_id' (a complete row other than the kept one
    for its id, further identical copies of the kept row included) and
    'unknown_customer' (the kept row names no policy). Built from aggregates
    and skew-safe joins only, so no claim id, however often repeated, is
    ranked inside a single task.
    """
    flagged = tagged.withColumn("_incomplete", any_missing(tagged, CLAIM_REQUIRED))
    incomplete = flagged.filter(F.col("_incomplete")).drop("_incomplete").withColumn("reason", F.lit("incomplete"))
    complete = flagged.filter(~F.col("_incomplete")).drop("_incomplete")
    # The source table breaks ties between identical rows of different files.
    order = CLAIM_ORDER + ["source_table"]
    kept = first_per_key(complete, "claim_id", order)
    duplicates = repeat_rows(discarded_copies(complete, "claim_id", order, kept), "_n").drop("_n") \
        .withColumn("reason", F.lit("duplicate_claim_id"))
    unknown = (salted_join(kept, customer_ids(policy_ids), "customer_id", "left_anti", hot_rows)
               .withColumn("reason", F.lit("unknown_customer")))
    return incomplete.unionByName(duplicates).unionByName(unknown)


def double_claims(clean: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """Losses that look claimed twice: one customer, day and amount under several claim ids.

    Claims are grouped first, so that only the few groups with several ids are checked against the policies."""
    dated = clean.select("customer_id", calendar_date(F.col("claim_date")).alias("claim_date"), "claim_amount", "claim_id")
    groups = (dated.filter(F.col("claim_date").isNotNull()).groupBy("customer_id", "claim_date", "claim_amount")
              .agg(F.sort_array(F.collect_list("claim_id")).alias("claim_ids")).filter(F.size("claim_ids") > 1))
    excess = (F.col("claim_amount") * (F.size("claim_ids") - 1)).cast("decimal(22,2)")
    return groups.join(customer_ids(policy_ids), "customer_id", "left_semi").withColumn("excess_amount", excess)


STATUSES = ("Approved", "Pending", "Rejected")


def standard_claims(tagged: DataFrame) -> DataFrame:
    """One claims table for analysis, from the stacked exports with their `source_table`.

    Ids lose outer spaces and are upper-cased, dates become dates, a status is the known word that the text
    begins with (else 'Other') and the branch is the city of the export. Of the rows with one id, the first by
    date (unreadable ones last), customer, amount, status and branch is kept."""
    status = F.lower(F.ltrim("claim_status"))
    word = F.coalesce(*[F.when(status.startswith(s.lower()), F.lit(s)) for s in STATUSES], F.lit("Other"))
    rows = drop_incomplete(tagged, CLAIM_REQUIRED).select(
        F.upper(F.trim("claim_id")).alias("claim_id"), "customer_id",
        money(F.col("claim_amount"), "claim_amount").alias("claim_amount"),
        calendar_date(F.col("claim_date")).alias("claim_date"), word.alias("claim_status"),
        F.initcap(F.regexp_replace("source_table", "^claims_", "")).alias("branch"))
    order = ["claim_date", "customer_id", "claim_amount", "claim_status", "branch"]
    first = F.min(F.struct(F.col("claim_date").isNull().alias("undated"), *order)).alias("first")
    return rows.filter("claim_id != ''").groupBy("claim_id").agg(first).select(
        "claim_id", *[f"first.{c}" for c in ("customer_id", "claim_amount", "claim_date", "claim_status", "branch")])
