SELECT station_id, date,
       CASE WHEN s_pm2_5 IS NULL AND s_pm10 IS NULL AND s_o3 IS NULL AND s_no2 IS NULL AND s_so2 IS NULL
            THEN NULL
            ELSE CAST(greatest(coalesce(s_pm2_5, -1), coalesce(s_pm10, -1), coalesce(s_o3, -1),
                               coalesce(s_no2, -1), coalesce(s_so2, -1)) AS DOUBLE) END AS aqi_index,
       provider_index, CAST(coalesce(n_hours, 0) AS INTEGER) AS n_hours,
       co, "no", no2, o3, so2, pm2_5, pm10, nh3, temperature, humidity, pressure, wind_speed
FROM sub LEFT JOIN hours USING (station_id, date)
