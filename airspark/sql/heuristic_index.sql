SELECT request_id, CAST(round_even(CAST((pm2_5 + pm10 + no2 + so2) / 4 AS DECIMAL(38, 18)), 1) AS DOUBLE) AS heuristic_aqi FROM checked WHERE len(failing) = 0
