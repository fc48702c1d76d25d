SELECT * FROM (
    SELECT station_id, date, aqi_index,
           lead(aqi_index, 24) OVER w AS aqi_24h,
           lead(aqi_index, 48) OVER w AS aqi_48h,
           lead(aqi_index, 72) OVER w AS aqi_72h
    FROM daily WINDOW w AS (PARTITION BY station_id ORDER BY date)
) WHERE aqi_24h IS NOT NULL AND aqi_48h IS NOT NULL AND aqi_72h IS NOT NULL
