"""How well the daily rows are covered: fills needed, hours behind the means, and the archive against rebuilt rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, POLLUTANTS, VALUES
from airspark.operators.series import fill_source_col


def _month() -> F.Column:
    return F.trunc("date", "month").alias("month")


def station_coverage(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per station and month: days with an index, days filled by each step, and hours behind the means.

    ``daily`` holds one row per station and date with ``n_hours``, ``hourly`` the
    deduplicated records.  Gaps are filled forward first, over all months of a
    station; a day counts for each way that any of its columns needs.
    """
    steps = daily.select(KEY, "date", "aqi_index", "n_hours", F.array(*[fill_source_col(c) for c in VALUES]).alias("steps"))

    def days(step: str) -> F.Column:
        return F.count_if(F.array_contains(F.filter("steps", lambda x: x.isNotNull()), step))

    months = steps.groupBy(KEY, _month()).agg(
        F.count(F.lit(1)).alias("days"), F.count("aqi_index").alias("days_with_index"), days("forward").alias("days_forward_filled"),
        days("backward").alias("days_backward_filled"), days("none").alias("days_unfilled"),
        F.min(F.coalesce("n_hours", F.lit(0))).cast("long").alias("min_hours"))
    hours = hourly.groupBy(KEY, _month()).agg(*[F.count(p).alias(f"{p}_hours") for p in POLLUTANTS])
    names = [f"{p}_hours" for p in POLLUTANTS]
    return months.join(hours, [KEY, "month"], "left").na.fill(0, names)


def reconcile(archive: DataFrame, rebuilt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare two daily tables per station and measure, over the dates that both cover.

    The span runs from the later of the two first dates to the earlier of the two
    last ones, over all stations; tables that share no date give no rows.  Also
    returns the station-dates in the span that only one table has, with its name.
    """
    ends = [side.agg(F.min("date"), F.max("date")).first() for side in (archive, rebuilt)]
    if None in (*ends[0], *ends[1]):
        ends = [("9999-12-31", "0001-01-01")] * 2
    span = F.col("date").between(F.lit(max(e[0] for e in ends)).cast("date"), F.lit(min(e[1] for e in ends)).cast("date"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter(span).select(KEY, "date", F.struct(*VALUES).alias(name))

    both = side(archive, "archive").join(side(rebuilt, "rebuilt"), [KEY, "date"], "full")
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"archive.{c}").alias("a"), F.col(f"rebuilt.{c}").alias("r")) for c in VALUES])
    a, r = F.col("a"), F.col("r")
    shared = a.isNotNull() & r.isNotNull()
    report = both.select(KEY, F.inline(measures)).groupBy(KEY, "measure").agg(
        F.count_if(shared).alias("days_both"), F.count_if(a.isNotNull() & r.isNull()).alias("days_only_archive"),
        F.count_if(a.isNull() & r.isNotNull()).alias("days_only_rebuilt"), F.avg(F.when(shared, a)).alias("archive_mean"),
        F.avg(F.when(shared, r)).alias("rebuilt_mean"), F.avg(F.abs(a - r)).alias("mean_abs_difference"))
    lone = both.filter("archive is null or rebuilt is null")
    return report, lone.select(KEY, "date", F.when(F.col("archive").isNull(), "rebuilt").otherwise("archive").alias("only_in"))
