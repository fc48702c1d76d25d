, merged AS (
    SELECT coalesce(h.station_id, w.station_id) AS station_id, coalesce(h.ts, w.ts) AS ts,
           h.provider_index, h.co, h."no", h.no2, h.o3, h.so2, h.pm2_5, h.pm10, h.nh3,
           w.temperature, w.humidity, w.pressure, w.wind_speed
    FROM hourly h
    FULL OUTER JOIN (SELECT *, CAST(date AS TIMESTAMPTZ) AS ts FROM wdays) w
        ON h.station_id = w.station_id AND h.ts = w.ts
)
