"""CSV folders with one dialect for every reader and writer.

Fields are quoted with '"' and a doubled quote escapes one, so free text with
quotes and commas survives. Leading and trailing spaces are kept on write,
since values such as 'Yes ' are data. Results are written as folders of part
files with a header, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

WRITE_OPTIONS = dict(DIALECT, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, multiline: bool = False, glob: str | None = None) -> DataFrame:
    """Read a CSV file or folder of part files.

    With `schema`, columns are bound by header name order as declared (no
    inference pass). With `infer`, Spark infers types (an extra pass over the
    data). Otherwise every field is text. `multiline` allows quoted newlines
    but stops Spark from splitting files.
    """
    reader = spark.read.options(**DIALECT).option("multiLine", str(multiline).lower())
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def read_parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every `part-*.csv` file of a result folder; a missing folder or one
    with no part files gives zero rows."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path) or not fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/part-*.csv")):
        return spark.createDataFrame([], schema)
    df = read_csv(spark, folder, schema=schema, glob="part-*.csv")
    return df.select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as a CSV folder with header, replacing earlier output."""
    if not path:
        raise ValueError("output location is unset")
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
