WITH parsed AS (
    SELECT station_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS st,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data.aqi') END AS aqi_text,
           http_status
    FROM live_feed
), judged AS (
    SELECT station_id, fetched_at,
           http_status = 200 AND st = 'ok' AND coalesce(regexp_matches(aqi_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS ok,
           aqi_text
    FROM parsed
)
SELECT * FROM (
    SELECT station_id, fetched_at,
           CASE WHEN coalesce(ok, false) THEN CAST(aqi_text AS DOUBLE) END AS aqi,
           CASE WHEN coalesce(ok, false) THEN 'ok' ELSE 'error' END AS status
    FROM judged
)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, status DESC, aqi DESC NULLS LAST) = 1
