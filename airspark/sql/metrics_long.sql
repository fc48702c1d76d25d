SELECT source, lead_days, metric, CAST(round_even(CAST(value AS DECIMAL(38, 18)), 3) AS DOUBLE) AS value FROM (
    SELECT source, lead_days, 'Mean Absolute Error' AS metric, mae AS value FROM verification
    UNION ALL SELECT source, lead_days, 'Root Mean Squared Error', rmse FROM verification
    UNION ALL SELECT source, lead_days, 'R² Score', r2 FROM verification
)
