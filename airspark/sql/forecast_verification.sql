, matched AS (
    SELECT h.source, CAST(h.date - CAST(h.issued_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lead_days,
           h.predicted_aqi - d.aqi_index AS err, d.aqi_index AS actual
    FROM harmonised h JOIN daily d ON d.station_id = h.station_id AND d.date = h.date
    WHERE h.predicted_aqi IS NOT NULL AND d.aqi_index IS NOT NULL
), verification AS (
    SELECT source, lead_days, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias,
           CASE WHEN var_pop(actual) > 0 THEN 1 - avg(err * err) / var_pop(actual) END AS r2
    FROM matched GROUP BY source, lead_days
)
