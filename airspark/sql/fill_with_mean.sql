SELECT station_id, date,
       coalesce(aqi_index, avg(aqi_index) OVER (PARTITION BY station_id)) AS aqi_index,
       coalesce(co, avg(co) OVER (PARTITION BY station_id)) AS co,
       coalesce("no", avg("no") OVER (PARTITION BY station_id)) AS "no",
       coalesce(no2, avg(no2) OVER (PARTITION BY station_id)) AS no2,
       coalesce(o3, avg(o3) OVER (PARTITION BY station_id)) AS o3,
       coalesce(so2, avg(so2) OVER (PARTITION BY station_id)) AS so2,
       coalesce(pm2_5, avg(pm2_5) OVER (PARTITION BY station_id)) AS pm2_5,
       coalesce(pm10, avg(pm10) OVER (PARTITION BY station_id)) AS pm10,
       coalesce(nh3, avg(nh3) OVER (PARTITION BY station_id)) AS nh3,
       coalesce(temperature, avg(temperature) OVER (PARTITION BY station_id)) AS temperature,
       coalesce(humidity, avg(humidity) OVER (PARTITION BY station_id)) AS humidity,
       coalesce(pressure, avg(pressure) OVER (PARTITION BY station_id)) AS pressure,
       coalesce(wind_speed, avg(wind_speed) OVER (PARTITION BY station_id)) AS wind_speed
FROM daily
