SELECT station_id, 'head' AS side, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS rn,
       date, aqi_index
FROM daily QUALIFY rn <= 5
UNION ALL
SELECT station_id, 'tail' AS side, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS INTEGER) AS rn,
       date, aqi_index
FROM daily QUALIFY rn <= 5
