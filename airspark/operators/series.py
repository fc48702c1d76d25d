"""Windows over each station's daily series.

Every frame counts rows, not days, and every window is partitioned by the
series key, so stations never mix and all windows of one chain share one
exchange and one sort.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.columns import KEY, VALUES


def by_date(key: str = KEY, order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def by_date_desc(key: str = KEY, order: str = "date"):
    return Window.partitionBy(key).orderBy(F.col(order).desc())


def whole(key: str = KEY):
    return Window.partitionBy(key)


def trailing(n: int, key: str = KEY, order: str = "date"):
    """The current row and the n-1 rows before it."""
    return by_date(key, order).rowsBetween(1 - n, Window.currentRow)


def lag_col(c: str, k: int, key: str = KEY) -> Column:
    return F.lag(F.col(c), k).over(by_date(key))


def lead_col(c: str, k: int, key: str = KEY) -> Column:
    return F.lead(F.col(c), k).over(by_date(key))


def rolling_mean(c: str, n: int, key: str = KEY) -> Column:
    """Mean of the non-NULL values among the last n rows; partial frames count."""
    return F.avg(F.col(c)).over(trailing(n, key))


def rolling_mean_strict(c: str, n: int, key: str = KEY) -> Column:
    """As rolling_mean, but NULL unless all n rows exist and hold values."""
    f = trailing(n, key)
    return F.when(F.count(F.col(c)).over(f) == n, F.avg(F.col(c)).over(f))


def rolling_stats(c: str, n: int, key: str = KEY) -> dict[str, Column]:
    f = trailing(n, key)
    x = F.col(c)
    return {
        f"{c}_rolling_mean_{n}": F.avg(x).over(f),
        # sample std, 0 when the frame holds fewer than two values
        f"{c}_rolling_std_{n}": F.coalesce(F.stddev_samp(x).over(f), F.lit(0.0)),
        f"{c}_rolling_max_{n}": F.max(x).over(f),
        f"{c}_rolling_min_{n}": F.min(x).over(f),
    }


def forward_fill_col(c: str, key: str = KEY) -> Column:
    """Latest non-NULL value at or before the row."""
    return F.last(F.col(c), ignorenulls=True).over(
        by_date(key).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def backward_fill_col(c: str, key: str = KEY) -> Column:
    """Earliest non-NULL value at or after the row.

    Written as a running window over the descending order: a frame ending at
    ``unboundedFollowing`` would be recomputed for every row.
    """
    return F.last(F.col(c), ignorenulls=True).over(
        by_date_desc(key).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def forward_fill(df: DataFrame, cols: Iterable[str] = VALUES, key: str = KEY) -> DataFrame:
    return df.withColumns({c: forward_fill_col(c, key) for c in cols})


def backward_fill(df: DataFrame, cols: Iterable[str] = VALUES, key: str = KEY) -> DataFrame:
    return df.withColumns({c: backward_fill_col(c, key) for c in cols})


def fill_both_ways(df: DataFrame, cols: Iterable[str] = VALUES, order: str = "forward_first",
                   key: str = KEY) -> DataFrame:
    """Fill every gap: one direction first, the other for what is left."""
    cols = list(cols)
    if order not in ("forward_first", "backward_first"):
        raise ValueError("order must be 'forward_first' or 'backward_first'")
    ff = {c: forward_fill_col(c, key) for c in cols}
    bf = {c: backward_fill_col(c, key) for c in cols}
    if order == "forward_first":
        return df.withColumns({c: F.coalesce(ff[c], bf[c]) for c in cols})
    return df.withColumns({c: F.coalesce(bf[c], ff[c]) for c in cols})


def fill_source_col(c: str, key: str = KEY) -> Column:
    """Where ``fill_both_ways`` (forward first) takes a gap's value from.

    ``forward`` is an earlier row, ``backward`` a later one and ``none`` means
    that the gap stays.  NULL for a row with a value of its own.
    """
    return (F.when(F.col(c).isNotNull(), F.lit(None).cast("string"))
            .when(forward_fill_col(c, key).isNotNull(), "forward")
            .when(backward_fill_col(c, key).isNotNull(), "backward")
            .otherwise("none"))


def interpolate(df: DataFrame, cols: Iterable[str] = VALUES, key: str = KEY) -> DataFrame:
    """Linear interpolation in row position between known neighbours.

    Interior gaps are interpolated, trailing gaps repeat the last value and
    leading gaps stay NULL.  The neighbours come from running windows over
    (position, value) pairs in both directions.
    """
    cols = list(cols)
    pos = "__pos"
    df = df.withColumn(pos, F.row_number().over(by_date(key)))
    up = by_date(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = by_date_desc(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for c in cols:
        # scalar running windows (position and value of the known neighbours) stay in
        # primitive columns, which is much cheaper than carrying structs through the window
        known_pos = F.when(F.col(c).isNotNull(), F.col(pos))
        p0 = F.last(known_pos, ignorenulls=True).over(up)
        v0 = F.last(F.col(c), ignorenulls=True).over(up)
        p1 = F.last(known_pos, ignorenulls=True).over(down)
        v1 = F.last(F.col(c), ignorenulls=True).over(down)
        interp = v0 + (v1 - v0) * (F.col(pos) - p0) / (p1 - p0)
        out[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(p0.isNotNull() & p1.isNotNull(), interp)
                  .when(p0.isNotNull(), v0))
    return df.withColumns(out).drop(pos)


def fill_with_mean(df: DataFrame, cols: Iterable[str] = VALUES, key: str = KEY) -> DataFrame:
    """Remaining gaps take the station's mean of the column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(F.col(c)).over(whole(key))) for c in cols})


def trailing_days(df: DataFrame, days: int = 365, key: str = KEY) -> DataFrame:
    """Rows on or after the station's own latest date minus ``days``."""
    last = F.max("date").over(whole(key))
    return (df.withColumn("__last", last)
            .filter(F.col("date") >= F.date_sub(F.col("__last"), days))
            .drop("__last"))


def latest_row(df: DataFrame, key: str = KEY, order: str = "date") -> DataFrame:
    """Each station's row with the greatest date (all columns kept)."""
    cols = [c for c in df.columns if c != key]
    r = F.max_by(F.struct(*cols), order)
    return df.groupBy(key).agg(r.alias("__r")).select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def head_tail(df: DataFrame, n: int = 5, key: str = KEY, cols: Iterable[str] = ("date", "aqi_index")) -> DataFrame:
    """The first and last n rows of each station, numbered from their own end.

    ``row_number() <= n`` lets Spark plan a per-partition top-k
    (WindowGroupLimit) before sorting whole partitions.
    """
    cols = list(cols)
    head = (df.withColumn("rn", F.row_number().over(by_date(key)))
            .filter(F.col("rn") <= n).select(key, F.lit("head").alias("side"), "rn", *cols))
    tail = (df.withColumn("rn", F.row_number().over(by_date_desc(key)))
            .filter(F.col("rn") <= n).select(key, F.lit("tail").alias("side"), "rn", *cols))
    return head.unionByName(tail).withColumn("rn", F.col("rn").cast("int"))


def tail_features(df: DataFrame, key: str = KEY, min_rows: int = 7) -> DataFrame:
    """Forecast inputs from the end of each series.

    Lags are the 1st, 2nd and 7th values from the end (the last row is lag 1)
    and means cover the last 3, 7 and 30 rows.  Only the last 30 rows of a
    station are aggregated; stations under ``min_rows`` rows give no row.
    """
    rn = F.row_number().over(by_date_desc(key))
    tail = df.select(key, "date", "aqi_index", rn.alias("rn"),
                     F.count(F.lit(1)).over(whole(key)).alias("n"))
    tail = tail.filter((F.col("rn") <= 30) & (F.col("n") >= min_rows))
    x = F.col("aqi_index")
    agg = tail.groupBy(key).agg(
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("rn") == 1, x)).alias("aqi_lag_1"),
        F.max(F.when(F.col("rn") == 2, x)).alias("aqi_lag_2"),
        F.max(F.when(F.col("rn") == 7, x)).alias("aqi_lag_7"),
        F.avg(F.when(F.col("rn") <= 3, x)).alias("aqi_3day_avg"),
        F.avg(F.when(F.col("rn") <= 7, x)).alias("aqi_7day_avg"),
        F.avg(x).alias("aqi_30day_avg"),
    )
    return agg
