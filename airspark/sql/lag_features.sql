SELECT station_id, date, aqi_index,
       lag(aqi_index, 1) OVER w AS aqi_lag_1,
       lag(aqi_index, 2) OVER w AS aqi_lag_2,
       lag(aqi_index, 7) OVER w AS aqi_lag_7
FROM daily
WINDOW w AS (PARTITION BY station_id ORDER BY date)
