SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT ts) AS n_hours,
       count(DISTINCT ts) FILTER (WHERE co IS NOT NULL AND "no" IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL
                                  AND so2 IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL
                                  AND nh3 IS NOT NULL) AS n_complete,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM hourly GROUP BY ALL
