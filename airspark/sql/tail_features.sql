, ranked AS (
    SELECT station_id, date, aqi_index,
           row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn,
           count(*) OVER (PARTITION BY station_id) AS n
    FROM daily
)
SELECT station_id, max(date) AS last_date,
       max(aqi_index) FILTER (WHERE rn = 1) AS aqi_lag_1,
       max(aqi_index) FILTER (WHERE rn = 2) AS aqi_lag_2,
       max(aqi_index) FILTER (WHERE rn = 7) AS aqi_lag_7,
       avg(aqi_index) FILTER (WHERE rn <= 3) AS aqi_3day_avg,
       avg(aqi_index) FILTER (WHERE rn <= 7) AS aqi_7day_avg,
       avg(aqi_index) FILTER (WHERE rn <= 30) AS aqi_30day_avg
FROM ranked WHERE n >= 7 GROUP BY station_id
