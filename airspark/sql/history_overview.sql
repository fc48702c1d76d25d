SELECT station_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
       avg(aqi_index) AS mean_index, min(aqi_index) AS min_index, max(aqi_index) AS max_index
FROM daily GROUP BY station_id
