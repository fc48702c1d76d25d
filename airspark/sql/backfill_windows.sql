SELECT station_id, CAST(k AS INTEGER) AS window_no,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' + k * INTERVAL 5 DAY AS window_start,
       least(TIMESTAMPTZ '2026-01-01 00:00:00+00' + (k + 1) * INTERVAL 5 DAY, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS window_end
FROM stations, range(0, 73) t(k)
WHERE TIMESTAMPTZ '2026-01-01 00:00:00+00' + k * INTERVAL 5 DAY < TIMESTAMPTZ '2027-01-01 00:00:00+00'
