"""Lenient-but-checked parsing of text fields from landed data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date, alone or with a midnight time and a UTC offset.
ARCHIVE_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]00:00:00(\+00:00|Z)?)?$"
FORECAST_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?$"


def decimal_or_null(text: Column) -> Column:
    """The number a text holds when it is exactly a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def date_from_text(text: Column, pattern: str = ARCHIVE_DATE_PATTERN) -> Column:
    """A valid yyyy-MM-dd date from trimmed text matching ``pattern``; impossible dates give NULL."""
    t = F.regexp_replace(text, r"^\s+|\s+\z", "")
    day = F.regexp_extract(t, pattern, 1)
    return F.when(t.rlike(pattern), F.try_to_date(day, "yyyy-MM-dd"))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: Column) -> Column:
    """The value unless it is NaN or infinite, as JSON texts such as "NaN" and "Infinity" become."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)
