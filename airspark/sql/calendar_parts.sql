SELECT station_id, date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(day(date) AS INTEGER) AS day,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       monthname(date) AS month_name
FROM daily
