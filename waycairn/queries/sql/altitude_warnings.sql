-- uses: resolve_weather, plan_starts, located_features
SELECT plan_id, feature_id, trunc(elevation_m)::INT AS altitude_m
FROM plan_starts p JOIN resolve_weather USING (plan_id), located_features f
WHERE weather_source = 'forecast' AND elevation_m IS NOT NULL AND round(@km(p, f), 6) <= 5
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY round(@km(p, f), 6), feature_id) = 1 AND elevation_m > 1500
