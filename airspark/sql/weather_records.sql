-- Daily rows of every valid landed weather payload, and the winning history day per station and date.
WITH wlanded AS (
    SELECT batch_id, station_id, kind, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.daily') END AS daily
    FROM weather_payloads
),
wflat AS (
    SELECT batch_id, station_id, kind, fetched_at, CAST(i AS INTEGER) AS position,
           CAST(try_strptime(json_extract_string(daily, '$.time[' || i || ']'), '%Y-%m-%d') AS DATE) AS date,
           CAST(json_extract(daily, '$.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature,
           CAST(json_extract(daily, '$.relative_humidity_2m_mean[' || i || ']') AS DOUBLE) AS humidity,
           CAST(json_extract(daily, '$.pressure_msl_mean[' || i || ']') AS DOUBLE) AS pressure,
           CAST(json_extract(daily, '$.wind_speed_10m_mean[' || i || ']') AS DOUBLE) AS wind_speed
    FROM (SELECT *, unnest(range(CAST(json_array_length(daily, '$.time') AS BIGINT))) AS i
          FROM wlanded WHERE json_type(daily) = 'OBJECT' AND json_type(daily, '$.time') = 'ARRAY')
),
wdays AS (
    SELECT station_id, date, temperature, humidity, pressure, wind_speed
    FROM wflat WHERE kind = 'history' AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, batch_id DESC) = 1
)
