"""The 0-500 air-quality index: sub-indices by breakpoint bands, the overall index,
health categories and rescaling of 1-5 provider classes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from airspark.columns import INDEX_POLLUTANTS

# Breakpoint bands per pollutant: (concentration low, concentration high,
# index low, index high).  Both ends are inclusive; concentrations are taken
# in the units the provider reports them, unconverted.
BREAKPOINTS = {
    "pm2_5": [
        (0.0, 12.0, 0, 50),
        (12.1, 35.4, 51, 100),
        (35.5, 55.4, 101, 150),
        (55.5, 150.4, 151, 200),
        (150.5, 250.4, 201, 300),
        (250.5, 350.4, 301, 400),
        (350.5, 500.4, 401, 500),
    ],
    "pm10": [
        (0.0, 54.0, 0, 50),
        (55.0, 154.0, 51, 100),
        (155.0, 254.0, 101, 150),
        (255.0, 354.0, 151, 200),
        (355.0, 424.0, 201, 300),
        (425.0, 504.0, 301, 400),
        (505.0, 604.0, 401, 500),
    ],
    "o3": [
        (0.0, 54.0, 0, 50),
        (54.1, 70.0, 51, 100),
        (70.1, 85.0, 101, 150),
        (85.1, 105.0, 151, 200),
        (105.1, 200.0, 201, 300),
    ],
    "no2": [
        (0.0, 53.0, 0, 50),
        (54.0, 100.0, 51, 100),
        (101.0, 360.0, 101, 150),
        (361.0, 649.0, 151, 200),
        (650.0, 1249.0, 201, 300),
    ],
    "so2": [
        (0.0, 35.0, 0, 50),
        (36.0, 75.0, 51, 100),
        (76.0, 185.0, 101, 150),
        (186.0, 304.0, 151, 200),
        (305.0, 604.0, 201, 300),
    ],
}

# Health categories by inclusive upper bound of the index.
CATEGORIES = [
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy (Sensitive)"),
    (200.0, "Unhealthy"),
    (300.0, "Very Unhealthy"),
]
TOP_CATEGORY = "Hazardous"


def sub_index(value: Column, pollutant: str, gap: str = "top", bands=None) -> Column:
    """Sub-index of one pollutant concentration on the 0-500 scale.

    Inside band ``[c_lo, c_hi]`` the index is interpolated linearly and left
    unrounded.  A value in no band (between two bands, negative or above the
    table) gets the table's top index with ``gap="top"``, the historical
    behaviour.  ``gap="floor"`` instead gives the top index of the highest band
    starting at or below the value, and NULL for negatives.  NULL stays NULL.
    """
    bands = bands or BREAKPOINTS[pollutant]
    top = float(max(b[3] for b in bands))
    v = value.cast("double")
    expr = None
    for c_lo, c_hi, i_lo, i_hi in bands:
        if c_hi == c_lo:
            inside = F.lit(float(i_hi))
        else:
            inside = F.lit(float(i_lo)) + (v - F.lit(c_lo)) / F.lit(c_hi - c_lo) * F.lit(float(i_hi - i_lo))
        cond = (v >= F.lit(c_lo)) & (v <= F.lit(c_hi))
        expr = F.when(cond, inside) if expr is None else expr.when(cond, inside)
    if gap == "top":
        fallback = F.lit(top)
    elif gap == "floor":
        fallback = F.lit(None).cast("double")
        for c_lo, _c_hi, _i_lo, i_hi in sorted(bands):
            fallback = F.when(v >= F.lit(c_lo), F.lit(float(i_hi))).otherwise(fallback)
    else:
        raise ValueError(f"gap must be 'top' or 'floor', not {gap!r}")
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(fallback))


def overall_index(cols: dict[str, Column] | None = None, gap: str = "top") -> Column:
    """Largest sub-index over pm2_5, pm10, o3, no2 and so2, skipping NULL ones.

    ``greatest`` skips NULLs, so the result is NULL only when all five are.
    ``cols`` maps pollutant names to columns (default: the same-named columns).
    """
    cols = cols or {}
    parts = [sub_index(cols.get(p, F.col(p)), p, gap) for p in INDEX_POLLUTANTS]
    return F.greatest(*parts)


def health_category(index: Column) -> Column:
    """Health category of a 0-500 index; inclusive upper bounds, NULL stays NULL."""
    expr = None
    for bound, name in CATEGORIES:
        cond = index <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(index.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(TOP_CATEGORY)))


def rescale(raw: Column, scale: float = 50.0, clamp: bool = True, digits: int = 2) -> Column:
    """Scale a raw prediction or class onto 0-500, clamp and round half to even.

    The NULL guard matters: ``greatest(0, least(NULL, 500))`` would be 500.
    ``clamp=False, digits=0`` is the batch convention: whole numbers, unclamped.
    """
    scaled = raw.cast("double") * F.lit(float(scale))
    if clamp:
        scaled = F.greatest(F.lit(0.0), F.least(scaled, F.lit(500.0)))
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.bround(scaled, digits))
