"""Conversions from landed text to typed values that fail loudly.

A value that does not convert stops the job with an error naming the column,
whatever the session's ANSI setting: `try_cast` finds the bad text and
`raise_error` aborts the task, so no partial output is committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.schemas import CLAIM_TYPES, MONEY, POLICY_TYPES


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def strict_cast(c: Column, dtype: T.DataType, name: str) -> Column:
    """Cast text to `dtype`; non-null text that does not convert raises."""
    converted = c.try_cast(dtype)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {name} value '"), c, F.lit("'"))),
    ).otherwise(converted)


def money(c: Column, name: str = "amount") -> Column:
    """Text or number to DECIMAL(12,2), rounded half up; NaN or overflow raises."""
    return strict_cast(c, MONEY, name)


# Typed policy columns as loaded; Annual_Premium is money.
POLICY_LOAD_TYPES = dict(POLICY_TYPES, Annual_Premium=MONEY)
CLAIM_LOAD_TYPES = dict(CLAIM_TYPES, claim_amount=MONEY)


def _typed(types: dict[str, T.DataType]) -> list[Column]:
    """Text columns converted to `types`; the first, the key, also fails on bad text in any other.

    Every use of the rows needs the key, so no column pruning or null filter skips the check."""
    columns = {name: empty_to_null(F.col(name)) for name in types}
    typed = {name: c if isinstance(types[name], T.StringType) else strict_cast(c, types[name], name)
             for name, c in columns.items()}
    key = next(iter(types))
    guarded = typed[key]
    for name, c in columns.items():
        if name != key and not isinstance(types[name], T.StringType):
            bad = c.isNotNull() & c.try_cast(types[name]).isNull()
            guarded = F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert {name} value '"), c, F.lit("'")))
                             ).otherwise(guarded)
    return [(guarded if name == key else c).alias(name) for name, c in typed.items()]


def typed_claim_columns(amount: T.DataType = MONEY) -> list[Column]:
    """Claim text columns converted to their types (empty text is null)."""
    return _typed(dict(CLAIM_LOAD_TYPES, claim_amount=amount))


def typed_policy_columns(text_columns: list[str], types: dict = POLICY_LOAD_TYPES) -> list[Column]:
    """Policy text columns converted to `types` (load types by default; empty text is null)."""
    return _typed({name: types[name] for name in text_columns})


def try_typed_columns(types: dict[str, T.DataType]) -> list[Column]:
    """Text columns converted to `types`; empty text, and text that does not convert, is null."""
    return [empty_to_null(F.col(name)).try_cast(dtype).alias(name) for name, dtype in types.items()]


def any_unconvertible(types: dict[str, T.DataType]) -> Column:
    """True when the text of any column is not empty and does not convert to its type."""
    return reduce(lambda a, b: a | b, [(F.col(name) != "") & F.col(name).try_cast(dtype).isNull()
                                       for name, dtype in types.items() if not isinstance(dtype, T.StringType)])
