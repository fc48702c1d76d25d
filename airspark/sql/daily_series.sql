-- The daily series: valid dates only, NaN as NULL, latest export per station and date
-- (differing rows of one export: the greatest values win).
WITH parsed AS (
    SELECT station_id,
           CASE WHEN regexp_matches(trim(date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]00:00:00(\+00:00|Z)?)?$')
                THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN isnan(aqi_index) THEN NULL ELSE aqi_index END AS aqi_index,
           CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
           CASE WHEN isnan("no") THEN NULL ELSE "no" END AS "no",
           CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
           CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
           CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
           CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
           CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
           CASE WHEN isnan(nh3) THEN NULL ELSE nh3 END AS nh3,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
           CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
           CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
           exported_at
    FROM daily_archive
),
daily AS (
    SELECT station_id, date, aqi_index, co, "no", no2, o3, so2, pm2_5, pm10, nh3,
           temperature, humidity, pressure, wind_speed
    FROM parsed
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date
        ORDER BY exported_at DESC, aqi_index DESC NULLS LAST, co DESC NULLS LAST, "no" DESC NULLS LAST,
                 no2 DESC NULLS LAST, o3 DESC NULLS LAST, so2 DESC NULLS LAST, pm2_5 DESC NULLS LAST,
                 pm10 DESC NULLS LAST, nh3 DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
                 pressure DESC NULLS LAST, wind_speed DESC NULLS LAST) = 1
)
