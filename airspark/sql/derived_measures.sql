SELECT station_id, date,
       temperature * humidity AS temp_humidity_interaction,
       pressure * wind_speed AS pressure_wind_interaction,
       temperature * pressure AS temp_pressure_interaction,
       wind_speed * temperature AS wind_temp_interaction,
       humidity * pressure AS humidity_pressure_interaction,
       wind_speed * (100.0 - humidity) AS wind_cleaning_effect,
       CASE WHEN pm10 + 0.000001 <> 0 THEN pm2_5 / (pm10 + 0.000001) END AS pm25_pm10_ratio,
       CASE WHEN no2 + 0.000001 <> 0 THEN co / (no2 + 0.000001) END AS co_no2_ratio
FROM daily
