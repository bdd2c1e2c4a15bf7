"""Rows to JSON message values and back.

Messages carry one JSON object per row with every value a JSON string, and an
empty string where the row had no value. Decoding keeps JSON strings exactly
(escapes decoded) and any other JSON value as its JSON text, numbers digit for digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The next number of a JSON text, and all that comes before it; digits inside strings are passed over.
_NUMBER = r'\G((?:[^"0-9-]++|' + _STRING + r')*+)(-?[0-9][0-9.eE+-]*+)'
# Begins the strings that stand in for numbers while a text is parsed; a private character of Unicode.
_MARK = "\uf8d7"


def _numbers_marked(value: Column) -> Column:
    """The JSON text with its numbers as marked strings, so that parsing cannot rewrite them."""
    return F.when(value.rlike(r'[:\[,]\s*-?[0-9]'), F.regexp_replace(value, _NUMBER, f'$1"{_MARK}$2"')).otherwise(value)


def _numbers_restored(field: Column) -> Column:
    """A parsed field with its marked strings as the numbers they were, within containers and by itself."""
    within = F.regexp_replace(field, f'"{_MARK}([^"]*+)"', "$1")
    return F.when(field.contains(_MARK), F.regexp_replace(within, _MARK, "")).otherwise(field)


def _single_object(value: Column) -> Column:
    """False or null where anything but white space follows a JSON object: the pair (value, 0) would not have two items."""
    return F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2


def encode_row(df: DataFrame, columns: list[str]) -> Column:
    """JSON object text of the named columns, all values as strings, null as ''."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
    return F.to_json(F.struct(*fields))


def _parsed(messages: DataFrame, columns: list[str], keep: tuple) -> tuple[DataFrame, list[Column], Column, Column]:
    """The messages with each value parsed once; the text of the named keys, whether the value is one JSON object
    with nothing after it, and its keys outside `columns`, to be selected from them.

    `json_tuple` reads all keys at once, keeping strings with their escapes decoded and other JSON values as their
    JSON text. Being a generator, it also stops later filters on the fields from being pushed
    beneath it and re-parsing the value per reference.
    """
    raw = [f"_raw_{i}" for i in range(len(columns))]
    # Keys are listed below the generator too, so filters see them as a column.
    with_keys = messages.select(*keep, "value", F.json_object_keys("value").alias("_keys"))
    parsed = with_keys.select(*keep, "value", "_keys", F.json_tuple(_numbers_marked(F.col("value")), *columns).alias(*raw))
    texts = [F.coalesce(_numbers_restored(F.col(r)), F.lit("")) for r in raw]
    is_object = F.col("_keys").isNotNull() & F.coalesce(_single_object(F.col("value")), F.lit(False))
    return parsed, texts, is_object, F.array_except(F.col("_keys"), F.array(*[F.lit(c) for c in columns]))


def decode_messages(messages: DataFrame, columns: list[str], strict: bool, keep: tuple = ()) -> DataFrame:
    """Columns `keep` plus each named key's text; a missing key or JSON null gives ''.

    A value that is not one JSON object, with nothing after it, fails the job. When `strict`, so does an
    object holding a key outside `columns`; otherwise extra keys are ignored.
    """
    parsed, texts, is_object, unknown = _parsed(messages, columns, keep)
    guard = F.when(~is_object, F.raise_error(F.concat(F.lit("message is not a JSON object: "), F.col("value"))))
    if strict:
        guard = guard.when(
            F.size(unknown) > 0,
            F.raise_error(F.concat(F.lit("message has unknown keys "), F.array_join(unknown, ","))),
        )
    # The guard is null for an acceptable value; folding it into the first
    # column keeps the check in the same projection as the fields.
    texts[0] = F.coalesce(guard, texts[0])
    return parsed.select(*keep, *[text.alias(c) for text, c in zip(texts, columns)])


def try_decode_messages(messages: DataFrame, columns: list[str], strict: bool, keep: tuple = ()) -> DataFrame:
    """As `decode_messages`, but no value fails the job: `reason` says what is wrong with it.

    It is 'not_an_object', 'unknown_key' (only when `strict`) or null. `value` is kept too."""
    parsed, texts, is_object, unknown = _parsed(messages, columns, keep)
    reason = F.when(~is_object, "not_an_object")
    if strict:
        reason = reason.when(F.size(unknown) > 0, "unknown_key")
    return parsed.select(*keep, "value", reason.alias("reason"), *[text.alias(c) for text, c in zip(texts, columns)])
