SELECT station_id, date, aqi_index,
       avg(aqi_index) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS aqi_3day_avg,
       avg(aqi_index) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS aqi_7day_avg,
       avg(aqi_index) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS aqi_30day_avg
FROM daily
