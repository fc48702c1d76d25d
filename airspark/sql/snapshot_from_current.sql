SELECT batch_id, station_id, fetched_at AS polled_at,
       CASE WHEN json_type(rec, '$.dt') IN ('UBIGINT', 'BIGINT') THEN to_timestamp(CAST(json_extract(rec, '$.dt') AS BIGINT)) END AS observed_at,
       CASE WHEN json_type(rec, '$.main.aqi') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.main.aqi') AS INTEGER) END AS aqi_index,
       CASE WHEN json_type(rec, '$.components.co') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.co') AS DOUBLE) END AS co,
       CASE WHEN json_type(rec, '$.components.no') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.no') AS DOUBLE) END AS "no",
       CASE WHEN json_type(rec, '$.components.no2') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.no2') AS DOUBLE) END AS no2,
       CASE WHEN json_type(rec, '$.components.o3') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.o3') AS DOUBLE) END AS o3,
       CASE WHEN json_type(rec, '$.components.so2') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.so2') AS DOUBLE) END AS so2,
       CASE WHEN json_type(rec, '$.components.pm2_5') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
       CASE WHEN json_type(rec, '$.components.pm10') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.pm10') AS DOUBLE) END AS pm10,
       CASE WHEN json_type(rec, '$.components.nh3') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.components.nh3') AS DOUBLE) END AS nh3
FROM (SELECT *, json_extract(lst, '$[0]') AS rec FROM landed
      WHERE kind = 'current' AND json_type(lst) = 'ARRAY' AND json_array_length(lst) > 0)
