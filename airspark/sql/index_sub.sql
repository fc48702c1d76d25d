-- Largest breakpoint sub-index of pm2_5, pm10, o3, no2, so2; values in no band take the top index.
, sub AS (
    SELECT *,
        CASE WHEN pm2_5 IS NULL THEN NULL
             WHEN pm2_5 BETWEEN 0.0 AND 12.0 THEN 0 + (pm2_5 - 0.0) / 12.0 * 50
             WHEN pm2_5 BETWEEN 12.1 AND 35.4 THEN 51 + (pm2_5 - 12.1) / (35.4::DOUBLE - 12.1::DOUBLE) * 49
             WHEN pm2_5 BETWEEN 35.5 AND 55.4 THEN 101 + (pm2_5 - 35.5) / (55.4::DOUBLE - 35.5::DOUBLE) * 49
             WHEN pm2_5 BETWEEN 55.5 AND 150.4 THEN 151 + (pm2_5 - 55.5) / (150.4::DOUBLE - 55.5::DOUBLE) * 49
             WHEN pm2_5 BETWEEN 150.5 AND 250.4 THEN 201 + (pm2_5 - 150.5) / (250.4::DOUBLE - 150.5::DOUBLE) * 99
             WHEN pm2_5 BETWEEN 250.5 AND 350.4 THEN 301 + (pm2_5 - 250.5) / (350.4::DOUBLE - 250.5::DOUBLE) * 99
             WHEN pm2_5 BETWEEN 350.5 AND 500.4 THEN 401 + (pm2_5 - 350.5) / (500.4::DOUBLE - 350.5::DOUBLE) * 99
             ELSE 500 END AS s_pm2_5,
        CASE WHEN pm10 IS NULL THEN NULL
             WHEN pm10 BETWEEN 0 AND 54 THEN 0 + (pm10 - 0.0) / 54.0 * 50
             WHEN pm10 BETWEEN 55 AND 154 THEN 51 + (pm10 - 55.0) / 99.0 * 49
             WHEN pm10 BETWEEN 155 AND 254 THEN 101 + (pm10 - 155.0) / 99.0 * 49
             WHEN pm10 BETWEEN 255 AND 354 THEN 151 + (pm10 - 255.0) / 99.0 * 49
             WHEN pm10 BETWEEN 355 AND 424 THEN 201 + (pm10 - 355.0) / 69.0 * 99
             WHEN pm10 BETWEEN 425 AND 504 THEN 301 + (pm10 - 425.0) / 79.0 * 99
             WHEN pm10 BETWEEN 505 AND 604 THEN 401 + (pm10 - 505.0) / 99.0 * 99
             ELSE 500 END AS s_pm10,
        CASE WHEN o3 IS NULL THEN NULL
             WHEN o3 BETWEEN 0.0 AND 54.0 THEN 0 + (o3 - 0.0) / 54.0 * 50
             WHEN o3 BETWEEN 54.1 AND 70.0 THEN 51 + (o3 - 54.1) / (70.0::DOUBLE - 54.1::DOUBLE) * 49
             WHEN o3 BETWEEN 70.1 AND 85.0 THEN 101 + (o3 - 70.1) / (85.0::DOUBLE - 70.1::DOUBLE) * 49
             WHEN o3 BETWEEN 85.1 AND 105.0 THEN 151 + (o3 - 85.1) / (105.0::DOUBLE - 85.1::DOUBLE) * 49
             WHEN o3 BETWEEN 105.1 AND 200.0 THEN 201 + (o3 - 105.1) / (200.0::DOUBLE - 105.1::DOUBLE) * 99
             ELSE 300 END AS s_o3,
        CASE WHEN no2 IS NULL THEN NULL
             WHEN no2 BETWEEN 0 AND 53 THEN 0 + (no2 - 0.0) / 53.0 * 50
             WHEN no2 BETWEEN 54 AND 100 THEN 51 + (no2 - 54.0) / 46.0 * 49
             WHEN no2 BETWEEN 101 AND 360 THEN 101 + (no2 - 101.0) / 259.0 * 49
             WHEN no2 BETWEEN 361 AND 649 THEN 151 + (no2 - 361.0) / 288.0 * 49
             WHEN no2 BETWEEN 650 AND 1249 THEN 201 + (no2 - 650.0) / 599.0 * 99
             ELSE 300 END AS s_no2,
        CASE WHEN so2 IS NULL THEN NULL
             WHEN so2 BETWEEN 0 AND 35 THEN 0 + (so2 - 0.0) / 35.0 * 50
             WHEN so2 BETWEEN 36 AND 75 THEN 51 + (so2 - 36.0) / 39.0 * 49
             WHEN so2 BETWEEN 76 AND 185 THEN 101 + (so2 - 76.0) / 109.0 * 49
             WHEN so2 BETWEEN 186 AND 304 THEN 151 + (so2 - 186.0) / 118.0 * 49
             WHEN so2 BETWEEN 305 AND 604 THEN 201 + (so2 - 305.0) / 299.0 * 99
             ELSE 300 END AS s_so2
    FROM daily
)
