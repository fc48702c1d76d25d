-- One reading per station and observed hour: the latest poll wins (then the greatest values).
SELECT station_id, observed_at, polled_at, co, "no", no2, o3, so2, pm2_5, pm10, nh3, aqi_index, n_polls
FROM (
    SELECT *, count(DISTINCT polled_at) OVER (PARTITION BY station_id, observed_at) AS n_polls
    FROM snapshot_log
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY polled_at DESC, co DESC NULLS LAST, "no" DESC NULLS LAST, no2 DESC NULLS LAST, o3 DESC NULLS LAST,
             so2 DESC NULLS LAST, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST, nh3 DESC NULLS LAST,
             aqi_index DESC NULLS LAST) = 1
