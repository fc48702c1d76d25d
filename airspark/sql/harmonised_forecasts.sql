-- Provider and model forecast rows in one layout: valid dates only, provider NULLs dropped.
WITH harmonised AS (
    SELECT DISTINCT ON (station_id, source, issued_at, date) *
    FROM (
        SELECT station_id, source, issued_at,
               CASE WHEN regexp_matches(trim(forecast_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?$')
                    THEN CAST(try_strptime(substr(trim(forecast_date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
               CASE WHEN source = 'provider' THEN aqi_index ELSE CAST(predicted_aqi AS DOUBLE) END AS predicted_aqi
        FROM published_forecasts
    )
    WHERE date IS NOT NULL AND (source <> 'provider' OR predicted_aqi IS NOT NULL)
),
merged AS (
    SELECT station_id, date, predicted_aqi, source, issued_at
    FROM (SELECT *, max(issued_at) OVER (PARTITION BY station_id, source) AS latest
          FROM harmonised WHERE issued_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00')
    WHERE issued_at = latest
    QUALIFY row_number() OVER (PARTITION BY station_id, date
                               ORDER BY CASE source WHEN 'provider' THEN 0 WHEN 'model' THEN 1 ELSE 2 END, source) = 1
),
published AS (
    SELECT station_id, date, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS rank,
           predicted_aqi, source
    FROM merged WHERE date > DATE '2027-01-01'
    QUALIFY rank <= 3
)
