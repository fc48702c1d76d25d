, long AS (
    UNPIVOT daily ON aqi_index, co, "no", no2, o3, so2, pm2_5, pm10, nh3, temperature, humidity, pressure, wind_speed
    INTO NAME column_name VALUE value
), stations AS (SELECT DISTINCT station_id FROM daily),
names AS (SELECT unnest(['aqi_index', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3',
                         'temperature', 'humidity', 'pressure', 'wind_speed']) AS column_name),
stats AS (
    SELECT station_id, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM long GROUP BY ALL
)
SELECT s.station_id, n.column_name, coalesce(t.count, 0) AS count, t.mean, t.std, t.min, t.p25, t.p50, t.p75, t.max
FROM stations s CROSS JOIN names n
LEFT JOIN stats t ON t.station_id = s.station_id AND t.column_name = n.column_name
