"""Calendar features of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column) -> Column:
    """0 for Monday to 6 for Sunday (``dayofweek`` would make Sunday 1)."""
    return F.weekday(date).cast("int")


def season(month: Column) -> Column:
    """(month % 12 + 3) div 3: December-February 1, March-May 2, June-August 3, September-November 4."""
    return F.floor((month % F.lit(12) + F.lit(3)) / F.lit(3)).cast("int")


def calendar_features(date: Column) -> dict[str, Column]:
    dow = day_of_week(date)
    month = F.month(date).cast("int")
    return {
        "day_of_week": dow,
        "month": month,
        "season": season(month),
        "is_weekend": (dow >= F.lit(5)).cast("int"),
    }


def calendar_parts(date: Column) -> dict[str, Column]:
    return {
        "year": F.year(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
        "day_of_year": F.dayofyear(date).cast("int"),
        "dayofweek": day_of_week(date),
        # full English month name; the MMMM pattern never abbreviates
        "month_name": F.date_format(date, "MMMM"),
    }
