, s AS (
    SELECT station_id, date,
           avg(aqi_index) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS aqi_7day_avg
    FROM daily
)
SELECT station_id, date, aqi_7day_avg,
       lag(aqi_7day_avg, 1) OVER w AS aqi_7day_avg_lag_1,
       lag(aqi_7day_avg, 2) OVER w AS aqi_7day_avg_lag_2,
       lag(aqi_7day_avg, 3) OVER w AS aqi_7day_avg_lag_3
FROM s WINDOW w AS (PARTITION BY station_id ORDER BY date)
