"""Weather interactions and pollutant ratios of a daily row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 0.000001


def _c(cols, name):
    return cols[name] if cols and name in cols else F.col(name)


def interactions(cols: dict[str, Column] | None = None) -> dict[str, Column]:
    t, h, p, w = (_c(cols, n) for n in ("temperature", "humidity", "pressure", "wind_speed"))
    return {
        "temp_humidity_interaction": t * h,
        "pressure_wind_interaction": p * w,
    }


def extra_interactions(cols: dict[str, Column] | None = None) -> dict[str, Column]:
    t, h, p, w = (_c(cols, n) for n in ("temperature", "humidity", "pressure", "wind_speed"))
    return {
        "temp_pressure_interaction": t * p,
        "wind_temp_interaction": w * t,
        "humidity_pressure_interaction": h * p,
        "wind_cleaning_effect": w * (F.lit(100.0) - h),
    }


def ratios(cols: dict[str, Column] | None = None) -> dict[str, Column]:
    """Ratios with a small offset; a zero denominator gives NULL, never an error."""
    return {
        "pm25_pm10_ratio": F.try_divide(_c(cols, "pm2_5"), _c(cols, "pm10") + F.lit(EPSILON)),
        "co_no2_ratio": F.try_divide(_c(cols, "co"), _c(cols, "no2") + F.lit(EPSILON)),
    }


def derived_measures(cols: dict[str, Column] | None = None) -> dict[str, Column]:
    out = {}
    out.update(interactions(cols))
    out.update(extra_interactions(cols))
    out.update(ratios(cols))
    return out
