SELECT station_id, max(predicted_aqi) AS peak_aqi, count(*) AS n_days FROM published GROUP BY station_id
