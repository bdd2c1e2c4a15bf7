"""Calendar dates in text, and the UTC date of a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(text: Column) -> Column:
    """DATE for text of the form YYYY-MM-DD naming a real date, else null."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# The ways in which claim dates are written: pattern of the whole text, and layout.
DATE_LAYOUTS = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
)


def calendar_date(text: Column) -> Column:
    """DATE for text that names a real day in one of `DATE_LAYOUTS`, else null."""
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, layout)) for shape, layout in DATE_LAYOUTS])
