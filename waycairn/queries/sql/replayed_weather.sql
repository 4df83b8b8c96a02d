-- uses: resolve_weather, last_replies, national_panels, forecast_panels, archive_panels
WITH panels AS (
    SELECT * FROM (
        SELECT * FROM national_panels UNION ALL BY NAME SELECT * FROM forecast_panels
        UNION ALL BY NAME SELECT * FROM archive_panels)
    JOIN last_replies USING (plan_id, reply_id)
    JOIN (VALUES ('national', 'national', 1), ('national', 'forecast', 2), ('forecast', 'forecast', 1),
        ('baseline', 'archive', 1)) choices(tier, service, choice) USING (service)
    JOIN seasonal_baseline b(plan_id, baseline_date, b1, b2, b3, b4) USING (plan_id)
    WHERE service <> 'archive' OR baseline_date IS NOT NULL
)
SELECT 'replayed' AS moment, plan_id, tier, coalesce(service, 'none') AS weather_source, temp_min_c, temp_max_c,
    wind_kmh, rain_prob_pct, coalesce(snow, false) AS snow, coalesce(is_forecast, true) AS is_forecast
FROM (SELECT plan_id, tier FROM resolve_weather) LEFT JOIN panels USING (plan_id, tier)
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY choice) = 1
