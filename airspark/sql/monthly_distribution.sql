, v AS (SELECT station_id, CAST(month(date) AS INTEGER) AS month, aqi_index AS x FROM daily WHERE aqi_index IS NOT NULL),
q AS (
    SELECT station_id, month, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY ALL
)
SELECT q.station_id, q.month, monthname(make_date(2000, q.month, 1)) AS month_name, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (station_id, month)
GROUP BY q.station_id, q.month, q.n, q.q1, q.median, q.q3
