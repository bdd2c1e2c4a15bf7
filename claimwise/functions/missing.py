"""What counts as a missing value.

Exports arrive with three spellings of "no value": SQL null, a floating-point
NaN and, for text, the empty string. Cleaning treats all three alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the column holds null, NaN (floating types) or '' (text)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def any_missing(df: DataFrame, names: list[str]) -> Column:
    """True when any of the named columns is missing."""
    return reduce(lambda a, b: a | b, [is_missing(df, n) for n in names])


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN mapped to null (other types pass through)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c
