SELECT station_id, observed_at, polled_at, aqi_index,
       CASE WHEN aqi_index IS NOT NULL THEN round_even(greatest(0.0, least(aqi_index * 50.0, 500.0)), 2) END AS scaled
FROM snapshot_log
