"""Joins that stay balanced when one key carries a large share of the rows.

A fleet policy can own a third of all claims; a plain shuffle join sends every
row of that customer to one task. `salted_join` first counts the left rows
per key (a partial aggregate: one row per key and task crosses the shuffle).
A key with at least `hot_rows` rows is hot and gets ceil(rows / hot_rows)
salts: each of its left rows takes one salt from a hash of the row, and its
right row (the right side has unique keys) is copied once per salt. All other
keys use salt 0. One shuffle join on (key, salt) then gives every task at most
about `hot_rows` rows of any key. The right side grows by at most
rows(left) / hot_rows copies, and the hot-key list — at most rows(left) /
hot_rows entries — is the only broadcast. No row is dropped or sampled, and
the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per key above which the key is spread over several join tasks.
DEFAULT_HOT_ROWS = 1_000_000
# Rows without a key match nothing and are spread over this many salts.
NULL_SALTS = 4_096


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """`left.join(right, key, how)` for a right side with unique `key` values.

    `how` is 'left_semi', 'left_anti', 'left' or 'inner'. The result has the
    plain join's rows, with the left columns first.
    """
    if how not in ("left_semi", "left_anti", "left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = (left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
           .filter(F.col("_rows") >= F.lit(hot_rows))
           .select(F.col(key).alias("_hot_key"), F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts")))
    salts = F.coalesce("_salts", F.when(F.col(key).isNull(), F.lit(NULL_SALTS)), F.lit(1))
    salted_left = (left.join(F.broadcast(hot), left[key] == hot["_hot_key"], "left")
                   .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), salts))
                   .drop("_hot_key", "_salts"))
    copies = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_right = (right.join(F.broadcast(hot), right[key] == hot["_hot_key"], "left")
                    .withColumn("_salt", F.explode(copies)).drop("_hot_key", "_salts"))
    joined = salted_left.join(salted_right, [key, "_salt"], how)
    extra = [] if how in ("left_semi", "left_anti") else [c for c in right.columns if c != key]
    return joined.select(*left.columns, *extra)


def mark_members(left: DataFrame, keys: DataFrame, key: str, flag: str,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add boolean `flag`: whether the row's `key` occurs in `keys` (one column)."""
    members = keys.select(F.col(keys.columns[0]).alias(key)).distinct().withColumn("_member", F.lit(True))
    joined = salted_join(left, members, key, "left", hot_rows)
    return joined.withColumn(flag, F.col("_member").isNotNull()).drop("_member")
