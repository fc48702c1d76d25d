"""Column-name lists shared by every module."""

KEY = "station_id"

# Pollutants reported by the provider, in payload order (µg/m³).
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
# Daily weather measures (°C, %, hPa, km/h).
WEATHER = ["temperature", "humidity", "pressure", "wind_speed"]
MEASURES = POLLUTANTS + WEATHER
# The daily value columns: the index plus the 12 measures.
VALUES = ["aqi_index"] + MEASURES
# Pollutants that take part in the 0-500 index.
INDEX_POLLUTANTS = ["pm2_5", "pm10", "o3", "no2", "so2"]

CALENDAR = ["day_of_week", "month", "season", "is_weekend"]
INDEX_LAGS = ["aqi_lag_1", "aqi_lag_2", "aqi_lag_7"]
INDEX_MEANS = ["aqi_3day_avg", "aqi_7day_avg", "aqi_30day_avg"]
INTERACTIONS = ["temp_humidity_interaction", "pressure_wind_interaction"]
RATIOS = ["pm25_pm10_ratio", "co_no2_ratio"]

# The 28-column daily feature table (date, index, measures and 14 derived).
FEATURE_TABLE = (["date", "aqi_index"] + MEASURES + CALENDAR + INDEX_LAGS + INDEX_MEANS
                 + INTERACTIONS + RATIOS)

SMOOTHED_LAGS = ["aqi_7day_avg_lag_1", "aqi_7day_avg_lag_2", "aqi_7day_avg_lag_3"]
# Compact model input: 16 features.
COMPACT_FEATURES = MEASURES + ["day_of_week"] + SMOOTHED_LAGS
# Full model input: 25 features, in model order.
FULL_FEATURES = (MEASURES + ["day_of_week", "month", "is_weekend"] + INTERACTIONS + RATIOS
                 + INDEX_LAGS + INDEX_MEANS)
# Same-day model input: the 26 feature-table columns other than date and the index.
SAME_DAY_FEATURES = [c for c in FEATURE_TABLE if c not in ("date", "aqi_index")]

# Lead targets and the number of daily rows each one looks ahead.
TARGETS = {"aqi_24h": 24, "aqi_48h": 48, "aqi_72h": 72}
HORIZON_LABELS = {"aqi_24h": "24h", "aqi_48h": "48h", "aqi_72h": "72h"}
