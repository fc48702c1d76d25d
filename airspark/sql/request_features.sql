SELECT request_id, co, "no", no2, o3, so2, pm2_5, pm10, nh3, temperature, humidity, pressure, wind_speed,
       CAST(isodow(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) - 1 AS INTEGER) AS day_of_week,
       CAST(month(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       temperature * humidity AS temp_humidity_interaction,
       pressure * wind_speed AS pressure_wind_interaction,
       CASE WHEN pm10 + 0.000001 <> 0 THEN pm2_5 / (pm10 + 0.000001) END AS pm25_pm10_ratio,
       CASE WHEN no2 + 0.000001 <> 0 THEN co / (no2 + 0.000001) END AS co_no2_ratio,
       80.0 AS aqi_lag_1, 78.0 AS aqi_lag_2, 75.0 AS aqi_lag_7, 77.0 AS aqi_3day_avg, 74.0 AS aqi_7day_avg,
       72.0 AS aqi_30day_avg
FROM checked WHERE len(failing) = 0
