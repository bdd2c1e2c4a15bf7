"""Small helpers shared by the corpus operators: safe column names and stored intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.settings import run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_col: str, n: int):
    """The fold, 0 to n - 1, that a document's id falls into."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and label of at most `rows` labelled documents, chosen by a hash of the id.

    The sample is bounded, so it may be broadcast: the documents are not shuffled."""
    chosen = (labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
