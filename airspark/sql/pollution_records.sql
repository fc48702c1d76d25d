-- Hourly records of every valid landed pollution payload, and the last arrival per station and hour.
WITH landed AS (
    SELECT DISTINCT ON (batch_id) batch_id, station_id, kind, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.list') END AS lst
    FROM pollution_payloads
),
elements AS (
    SELECT batch_id, station_id, kind, fetched_at, CAST(i AS INTEGER) AS position,
           json_extract(lst, '$[' || i || ']') AS rec
    FROM (SELECT *, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS i FROM landed WHERE json_type(lst) = 'ARRAY')
),
flat AS (
    SELECT batch_id, station_id, kind, fetched_at, position,
           to_timestamp(CAST(json_extract(rec, '$.dt') AS BIGINT)) AS ts,
           CASE WHEN json_type(rec, '$.main.aqi') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.main.aqi') AS INTEGER) END AS provider_index,
           CASE WHEN json_type(rec, '$.components.co') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.co') AS DOUBLE) END AS co,
           CASE WHEN json_type(rec, '$.components.no') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.no') AS DOUBLE) END AS "no",
           CASE WHEN json_type(rec, '$.components.no2') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.no2') AS DOUBLE) END AS no2,
           CASE WHEN json_type(rec, '$.components.o3') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.o3') AS DOUBLE) END AS o3,
           CASE WHEN json_type(rec, '$.components.so2') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.so2') AS DOUBLE) END AS so2,
           CASE WHEN json_type(rec, '$.components.pm2_5') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
           CASE WHEN json_type(rec, '$.components.pm10') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.pm10') AS DOUBLE) END AS pm10,
           CASE WHEN json_type(rec, '$.components.nh3') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(rec, '$.components.nh3') AS DOUBLE) END AS nh3
    FROM elements
    WHERE json_type(rec, '$.dt') IN ('UBIGINT', 'BIGINT')
),
hourly AS (
    SELECT station_id, ts, batch_id, fetched_at, provider_index, co, "no", no2, o3, so2, pm2_5, pm10, nh3
    FROM flat WHERE kind = 'history'
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at DESC, batch_id DESC, position DESC) = 1
)
