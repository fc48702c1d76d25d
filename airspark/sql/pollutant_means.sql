, m AS (
    UNPIVOT (SELECT station_id, avg(co) AS co, avg("no") AS "no", avg(no2) AS no2, avg(o3) AS o3,
                    avg(so2) AS so2, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
             FROM daily GROUP BY station_id)
    ON co, "no", no2, o3, so2, pm2_5, pm10, nh3 INTO NAME pollutant VALUE mean_value
)
SELECT station_id, pollutant, mean_value,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY mean_value DESC NULLS LAST, pollutant) AS INTEGER) AS rank
FROM m
