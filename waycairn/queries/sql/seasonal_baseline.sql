-- uses: cell_readings
WITH wanted AS (
    SELECT plan_id, 'archive' AS provider,
        try_cast((year(activity_date) - 1) || strftime(activity_date, '-%m-%d') AS DATE) AS valid_on
    FROM plan_requests
)
SELECT plan_id, valid_on AS baseline_date, reading_id, temp_min_c, temp_max_c, wind_kmh
FROM wanted LEFT JOIN cell_readings USING (plan_id, provider, valid_on)
