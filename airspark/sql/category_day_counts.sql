, cat AS (
    SELECT station_id, CAST(year(date) AS INTEGER) AS year,
           CASE WHEN aqi_index IS NULL THEN NULL
                WHEN aqi_index <= 50 THEN 'Good'
                WHEN aqi_index <= 100 THEN 'Moderate'
                WHEN aqi_index <= 150 THEN 'Unhealthy (Sensitive)'
                WHEN aqi_index <= 200 THEN 'Unhealthy'
                WHEN aqi_index <= 300 THEN 'Very Unhealthy'
                ELSE 'Hazardous' END AS category
    FROM daily
)
SELECT station_id, year, category, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id, year) AS share
FROM cat GROUP BY station_id, year, category
