"""The daily archive: typed, dated, one row per station and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, VALUES
from airspark.functions.parsing import date_from_text, nan_to_null
from airspark.sources.tables import MissingColumnError


def clean_archive(archive: DataFrame) -> DataFrame:
    """Parse dates, map NaN to NULL and drop rows whose date is not a valid day."""
    if "date" not in archive.columns:
        raise MissingColumnError("the daily archive has no 'date' column")
    return (archive
            .select(KEY, date_from_text(F.col("date")).alias("date"),
                    *[nan_to_null(F.col(c).cast("double")).alias(c) for c in VALUES],
                    "exported_at")
            .filter(F.col("date").isNotNull()))


def latest_export(rows: DataFrame) -> DataFrame:
    """One row per (station_id, date): the row of the latest export wins whole.

    Differing rows of one export resolve by the greatest values struct, so
    the choice is the same on every run and in the streaming refresh.
    """
    win = F.max(F.struct("exported_at", *VALUES))
    return (rows.groupBy(KEY, "date").agg(win.alias("r"))
            .select(KEY, "date", *[F.col(f"r.{c}").alias(c) for c in VALUES]))


def load_daily(archive: DataFrame) -> DataFrame:
    """The daily series: one typed row per (station_id, date).

    The dedup aggregates on (station_id, date) with a map-side partial step,
    so repeated exports collapse before the shuffle and a station with a
    huge share of raw rows is still spread over its dates.  Later
    per-station windows shuffle only these deduplicated rows, which a
    station's time span bounds (a few thousand per station).
    """
    return latest_export(clean_archive(archive))
