SELECT station_id, date,
       first_value(aqi_index IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS aqi_index,
       first_value(co IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS co,
       first_value("no" IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS "no",
       first_value(no2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS no2,
       first_value(o3 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS o3,
       first_value(so2 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS so2,
       first_value(pm2_5 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm2_5,
       first_value(pm10 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm10,
       first_value(nh3 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh3,
       first_value(temperature IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temperature,
       first_value(humidity IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS humidity,
       first_value(pressure IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pressure,
       first_value(wind_speed IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed
FROM daily
