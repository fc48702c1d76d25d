SELECT station_id, date, aqi_index,
       CASE WHEN count(aqi_index) OVER w3 = 3 THEN avg(aqi_index) OVER w3 END AS aqi_3day_avg,
       CASE WHEN count(aqi_index) OVER w7 = 7 THEN avg(aqi_index) OVER w7 END AS aqi_7day_avg,
       CASE WHEN count(aqi_index) OVER w30 = 30 THEN avg(aqi_index) OVER w30 END AS aqi_30day_avg
FROM daily
WINDOW w3 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
