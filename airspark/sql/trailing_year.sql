SELECT * EXCLUDE (last_date) FROM (
    SELECT *, max(date) OVER (PARTITION BY station_id) AS last_date FROM daily
) WHERE date >= last_date - INTERVAL 365 DAY
