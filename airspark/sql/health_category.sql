SELECT station_id, date, aqi_index,
       CASE WHEN aqi_index IS NULL THEN NULL
            WHEN aqi_index <= 50 THEN 'Good'
            WHEN aqi_index <= 100 THEN 'Moderate'
            WHEN aqi_index <= 150 THEN 'Unhealthy (Sensitive)'
            WHEN aqi_index <= 200 THEN 'Unhealthy'
            WHEN aqi_index <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS category
FROM daily
