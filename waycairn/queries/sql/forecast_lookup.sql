-- uses: cell_readings
SELECT plan_id, provider, reading_id, temp_min_c, temp_max_c, wind_kmh, gust_kmh, rain_prob_pct, uv_index, snow
FROM (SELECT plan_id, activity_date AS valid_on, unnest(['national', 'forecast']) AS provider FROM plan_requests)
LEFT JOIN cell_readings USING (plan_id, provider, valid_on)
