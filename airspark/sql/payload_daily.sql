, daily AS (
    SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
           avg(provider_index) AS provider_index,
           count(*) AS n_rows,
           CAST(avg(CAST(co AS DECIMAL(38, 18))) AS DOUBLE) AS co, CAST(avg(CAST("no" AS DECIMAL(38, 18))) AS DOUBLE) AS "no", CAST(avg(CAST(no2 AS DECIMAL(38, 18))) AS DOUBLE) AS no2, CAST(avg(CAST(o3 AS DECIMAL(38, 18))) AS DOUBLE) AS o3, CAST(avg(CAST(so2 AS DECIMAL(38, 18))) AS DOUBLE) AS so2,
           CAST(avg(CAST(pm2_5 AS DECIMAL(38, 18))) AS DOUBLE) AS pm2_5, CAST(avg(CAST(pm10 AS DECIMAL(38, 18))) AS DOUBLE) AS pm10, CAST(avg(CAST(nh3 AS DECIMAL(38, 18))) AS DOUBLE) AS nh3,
           CAST(avg(CAST(temperature AS DECIMAL(38, 18))) AS DOUBLE) AS temperature, CAST(avg(CAST(humidity AS DECIMAL(38, 18))) AS DOUBLE) AS humidity, CAST(avg(CAST(pressure AS DECIMAL(38, 18))) AS DOUBLE) AS pressure,
           CAST(avg(CAST(wind_speed AS DECIMAL(38, 18))) AS DOUBLE) AS wind_speed
    FROM merged GROUP BY ALL
), hours AS (
    SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n_hours FROM hourly GROUP BY ALL
)
