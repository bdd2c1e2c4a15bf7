"""As-of join: every event with the version of its key that was current when it happened.

A window over each key's whole history would put all events of one fleet
customer into one task. Time is therefore cut into buckets:

1. Inside a bucket, events and versions of a key are put in order of time and
   each event takes the last version before it.
2. The version that was current when a bucket began comes from a summary with
   one row per key and bucket, so it is as long as the time span, not as the
   number of events.

Nothing is joined or broadcast, and a key's work spreads over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86_400


def with_version_as_of(events: DataFrame, versions: DataFrame, key: str, time: str, order: list[str],
                       bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The columns of `events` plus `version`, a struct of all columns of `versions`.

    Both sides have `key` and `time`. An event takes the version of its key with the latest time that is not
    after its own; of several with that time, the one that is last by the columns `order`. `version` is null
    where there is none, and for events without a key or a time."""
    bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_seconds * 1_000_000))
    version_type = versions.select(F.struct(*versions.columns).alias("v")).schema["v"].dataType
    event_type = events.select(F.struct(*events.columns).alias("e")).schema["e"].dataType

    def rows(df: DataFrame, event: Column, version: Column) -> DataFrame:
        return df.select(F.col(key).alias("_key"), bucket.alias("_bucket"), F.col(time).alias("_time"),
                         event.cast(event_type).alias("_event"), version.cast(version_type).alias("_version"))

    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    happened = rows(events.filter(known), F.struct(*events.columns), F.lit(None))
    changed = rows(versions.filter(known), F.lit(None), F.struct(*versions.columns))

    # What each bucket ends with, and from that what the following ones begin with.
    latest = F.max_by("_version", F.struct("_time", *[F.col(f"_version.{c}").alias(c) for c in order]))
    ends = (changed.groupBy("_key", "_bucket").agg(latest.alias("_version"))
            .unionByName(happened.groupBy("_key", "_bucket").agg(F.lit(None).cast(version_type).alias("_version")))
            .groupBy("_key", "_bucket").agg(F.first("_version", ignorenulls=True).alias("_version")))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ends.withColumn("_version", F.last("_version", ignorenulls=True).over(earlier))
              .filter(F.col("_version").isNotNull())
              .select("_key", "_bucket", F.lit(None).cast("timestamp").alias("_time"),
                      F.lit(None).cast(event_type).alias("_event"), "_version"))

    # In order: the version at the start (no time), then by time, versions before events.
    in_order = Window.partitionBy("_key", "_bucket").orderBy(
        F.asc_nulls_first("_time"), F.col("_event").isNotNull(), *[F.col(f"_version.{c}") for c in order])
    found = (happened.unionByName(changed).unionByName(starts)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(
                 in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .filter(F.col("_event").isNotNull()))
    unknown = events.filter(~known).select(*events.columns, F.lit(None).cast(version_type).alias("version"))
    return found.select(*[F.col("_event").getField(c).alias(c) for c in events.columns],
                        F.col("_version").alias("version")).unionByName(unknown)
