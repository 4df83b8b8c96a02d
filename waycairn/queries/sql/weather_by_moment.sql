-- uses: forecast_lookup, seasonal_baseline
-- Each plan's weather when it was submitted, and on the day of the outing.
WITH moments AS (
    SELECT plan_id, activity_start AS s, unnest(['submitted', 'on the day']) AS moment,
        unnest([activity_date - make_timestamp(epoch_us(submitted_at))::DATE, 0]) AS ahead
    FROM plan_requests
),
tiers AS (
    SELECT plan_id, moment, ahead, CASE
        WHEN ahead BETWEEN 0 AND 6 AND s.lat BETWEEN 27 AND 44 AND s.lon BETWEEN -18 AND 5 THEN 'national'
        WHEN ahead BETWEEN 0 AND 10 THEN 'forecast' ELSE 'baseline' END AS tier
    FROM moments
),
readings AS (
    SELECT * FROM (
        SELECT * FROM forecast_lookup UNION ALL BY NAME SELECT *, 'archive' AS provider FROM seasonal_baseline)
    JOIN (VALUES ('national', 'national', 1), ('national', 'forecast', 2), ('forecast', 'forecast', 1),
        ('baseline', 'archive', 1)) choices(tier, provider, choice) USING (provider)
    WHERE reading_id IS NOT NULL
)
SELECT moment, ahead, plan_id, tier, coalesce(provider, 'none') AS weather_source, temp_min_c, temp_max_c, wind_kmh,
    if(provider = 'forecast', gust_kmh, NULL) AS gust_kmh, rain_prob_pct,
    if(provider = 'forecast', uv_index, NULL) AS uv_index, coalesce(snow, false) AS snow,
    weather_source <> 'archive' AS is_forecast
FROM tiers LEFT JOIN readings USING (plan_id, tier)
QUALIFY row_number() OVER (PARTITION BY plan_id, moment ORDER BY choice) = 1
