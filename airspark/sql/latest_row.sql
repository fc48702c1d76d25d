SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) = 1
