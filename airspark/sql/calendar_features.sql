SELECT station_id, date,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month,
       CAST((month(date) % 12 + 3) // 3 AS INTEGER) AS season,
       CAST(CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM daily
