"""Serving tables: loaded insert-if-absent, or synchronised with the current results.

A file-backed serving table is a stored snapshot (read-only) plus a folder of
numbered changes. A load adds rows whose key the table does not hold yet and
never updates a stored row. A synchronisation writes the table anew: rows that
went stale are replaced, and the replaced ones stay in the table's history.
Either is one Spark job: offered rows are converted to the serving types (bad
text fails the job), de-duplicated on the key and joined with the stored rows.
A change that was not written whole is never read, so each takes effect as a
whole or not at all. One writer at a time may change a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.typing import empty_to_null, strict_cast
from claimwise.operators.quality import first_per_key
from claimwise.sources.commits import commit, committed

# How the folders of whole versions end, and how the rows within them are told apart.
VERSION = "version"
ROWS, CURRENT, REPLACED = "rows", "current", "replaced"


@dataclass
class LoadReport:
    table: str
    offered: int
    inserted: int


@dataclass
class ServingTable:
    name: str
    key: str
    schema: T.StructType
    inserts: str
    stored: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's content: the last whole version, and all that was inserted since."""
        changes = committed(spark, self.inserts)
        last = max((i for i, name in enumerate(changes) if name.endswith(VERSION)), default=None)
        parts = [f"{self.inserts}/{name}" for name in changes[0 if last is None else last + 1:]]
        if last is not None:
            parts.append(f"{self.inserts}/{changes[last]}/{ROWS}={CURRENT}")
        frames = [spark.read.schema(self.schema).parquet(*parts)] if parts else []
        if self.stored and last is None:
            frames.append(spark.read.parquet(self.stored).select(*self.schema.fieldNames()))
        return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], self.schema)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every row that a synchronisation replaced, with the time when it did (`changed_at`)."""
        return self._changes(spark, REPLACED, [n for n in committed(spark, self.inserts) if n.endswith(VERSION)])

    def _changes(self, spark: SparkSession, rows: str, versions: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("change", T.StringType()),
                               T.StructField("changed_at", T.TimestampType())])
        # A version without such rows has no folder for them, so the versions are read as a whole and pruned.
        frames = [spark.read.schema(T.StructType([*schema.fields, T.StructField(ROWS, T.StringType())]))
                  .parquet(f"{self.inserts}/{name}").filter(F.col(ROWS) == rows).drop(ROWS) for name in versions]
        return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)

    def snapshot(self, spark: SparkSession, path: str, inserts: str, files: int | None = None) -> "ServingTable":
        """Write the current content to the new location `path` and return a table
        reading it, with `inserts` (also new) for later loads.

        Repeated loads leave many small insert files; a snapshot rewrites them
        as `files` files (by default as many as Spark plans) without deleting
        the old locations, which callers may retire once readers have moved.
        """
        content = self.read(spark)
        if files:
            content = content.repartition(files)
        content.write.parquet(path)
        return ServingTable(self.name, self.key, self.schema, inserts, path)

    def load(self, spark: SparkSession, offered: DataFrame) -> LoadReport:
        """Insert the offered rows whose key is absent; returns offered and inserted counts."""
        typed = conform_types(offered, self.schema)
        seen, inserted = Observation(f"{self.name}_offered"), Observation(f"{self.name}_inserted")
        typed = typed.observe(seen, F.count(F.lit(1)).alias("n"))
        one_per_key = self._one_per_key(typed)
        stored_keys = self.read(spark).select(self.key)
        new = one_per_key.join(stored_keys, self.key, "left_anti").observe(inserted, F.count(F.lit(1)).alias("n"))
        commit(new.select(*self.schema.fieldNames()), self.inserts, "insert")
        return LoadReport(self.name, int(seen.get["n"]), int(inserted.get["n"]))

    def sync(self, spark: SparkSession, current: DataFrame) -> DataFrame:
        """Replace stored rows that differ from the current ones, and add those whose key is absent.

        Nulls are equal to each other and differ from any value. Stored rows without a current row stay; current
        rows without a key are passed over. Returns the new rows with `change` 'corrected' or 'added' and
        `changed_at`. The join and the new version are one job, and the stored keys must be unique."""
        columns = self.schema.fieldNames()
        offered = self._one_per_key(conform_types(current, self.schema).filter(F.col(self.key).isNotNull()))
        old = self.read(spark).select(self.key, F.struct(*columns).alias("old"))
        both = old.join(offered.select(self.key, F.struct(*columns).alias("new")), self.key, "full")
        differs = ~reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
        change = (F.when(F.col("old").isNull(), "added")
                  .when(F.col("new").isNotNull() & differs, "corrected"))
        both = both.select("old", F.coalesce("new", "old").alias("new"), change.alias("change"))

        def row(kind: str, source: str):
            changed_at = F.when(F.col("change").isNotNull(), F.current_timestamp())
            return F.struct(*[F.col(f"{source}.{c}").alias(c) for c in columns], "change",
                            changed_at.alias("changed_at"), F.lit(kind).alias(ROWS))

        replaced = F.when(F.col("change") == "corrected", row(REPLACED, "old"))
        rows = both.select(F.inline(F.array_compact(F.array(row(CURRENT, "new"), replaced))))
        version = commit(rows, self.inserts, VERSION, (ROWS,))
        return self._changes(spark, CURRENT, [version.rsplit("/", 1)[1]]).filter(F.col("change").isNotNull())

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.key, [c for c in self.schema.fieldNames() if c != self.key])


def conform_types(offered: DataFrame, schema: T.StructType) -> DataFrame:
    """Offered columns converted to the serving types; bad text or overflow fails."""
    cols = []
    for f in schema.fields:
        src = offered.schema[f.name].dataType
        c = F.col(f.name)
        if isinstance(src, T.StringType) and not isinstance(f.dataType, T.StringType):
            c = strict_cast(empty_to_null(c), f.dataType, f.name)
        elif src != f.dataType:
            c = strict_cast(c, f.dataType, f.name)
        cols.append(c.alias(f.name))
    return offered.select(*cols)


def load_in_order(spark: SparkSession, loads: list[tuple[ServingTable, callable]]) -> list[LoadReport]:
    """Load tables one after another, each on its own; stop at the first failure.

    Each entry pairs a table with a function producing its offered rows. Tables
    loaded before a failure keep their inserts; the failing table is unchanged
    and later tables are not started. The error is raised after recording the
    reports of the completed loads on the exception (`exc.reports`).
    """
    reports: list[LoadReport] = []
    for table, offered in loads:
        try:
            reports.append(table.load(spark, offered()))
        except Exception as exc:
            exc.reports = list(reports)
            raise
    return reports
