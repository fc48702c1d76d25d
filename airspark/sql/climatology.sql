SELECT station_id, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       avg(temperature) AS temperature, avg(humidity) AS humidity, avg(pressure) AS pressure,
       avg(wind_speed) AS wind_speed, count(*) AS n_days
FROM daily GROUP BY ALL
