"""Checks and cleaning shared by the policy and claims jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.missing import any_missing


class MissingColumnsError(ValueError):
    """Raised when a table lacks required column names."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required names absent from `df` (exact, case-sensitive); no job runs."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str], table: str) -> DataFrame:
    """Return `df` unchanged, or raise naming every missing required column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def conform_type(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """The column cast to `dtype` when stored with another type, else unchanged.

    Decimal amounts keep their exactness (money is handled as decimal later).
    """
    current = df.schema[name].dataType
    if current == dtype or (isinstance(current, T.DecimalType) and isinstance(dtype, T.DoubleType)):
        return F.col(name)
    return F.col(name).cast(dtype).alias(name)


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Keep rows whose required columns are all present (not null, NaN or '')."""
    return df.filter(~any_missing(df, required))


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the first in `order` (ascending, nulls first).

    Expressed as a grouped `min` over a struct of the ordering columns followed
    by the remaining ones, so Spark aggregates partially before the shuffle
    (exact copies collapse map-side) and the choice does not depend on input
    order or partitioning.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = order + rest
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in fields])
            .select(*df.columns))


def repeat_rows(df: DataFrame, count: str, chunk: int = 1024) -> DataFrame:
    """Each row repeated `count` times (rows with a count of 0 or less vanish).

    Two nested explodes keep every generated array at most `chunk` long, so a
    row standing for millions of identical copies never builds one huge array.
    """
    n = F.col(count)
    chunks = F.sequence(F.lit(0), (F.ceil(n / F.lit(chunk)) - 1).cast("int"))
    in_chunk = F.sequence(F.lit(1), F.least(F.lit(chunk), (n - F.col("_chunk") * F.lit(chunk)).cast("int")))
    return (df.filter(n > 0).withColumn("_chunk", F.explode(chunks))
            .withColumn("_copy", F.explode(in_chunk)).drop("_chunk", "_copy"))


def discarded_copies(complete: DataFrame, key: str, order: list[str], kept: DataFrame | None = None) -> DataFrame:
    """The complete rows that deduplication on `key` discards, with their multiplicity.

    Identical rows are first collapsed to one row with a count `_n` (combined
    map-side, so heavily repeated rows never gather in one task); each
    distinct row is then joined to the row kept for its key (the first in
    `order`, as `first_per_key` chooses) through a skew-safe join. The kept
    row's group gives up one copy; every other group is discarded whole.
    Returns the distinct rows with `_n` = copies discarded. `kept`, when the
    caller already has it, is `first_per_key(complete, key, order)`.
    """
    from claimwise.operators.skew import salted_join
    cols = complete.columns
    groups = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = first_per_key(complete, key, order) if kept is None else kept
    marker = kept.select(key, F.struct(*[F.col(c) for c in cols if c != key]).alias("_kept"))
    joined = salted_join(groups, marker, key, "inner")
    this = F.struct(*[F.col(c) for c in cols if c != key])
    is_kept = this.eqNullSafe(F.col("_kept"))
    return joined.withColumn("_n", F.when(is_kept, F.col("_n") - 1).otherwise(F.col("_n"))).drop("_kept")
