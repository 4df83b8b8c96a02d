-- uses: conditions_by_moment, resolve_routes, classify_activities
SELECT moment, plan_id, rule_no, code, level, measure
FROM conditions_by_moment
JOIN resolve_routes USING (plan_id)
JOIN classify_activities USING (plan_id),
LATERAL (VALUES
    (1, 'heat_warning', 'warning', high, high >= 30),
    (2, 'heat_caution', 'caution', high, high >= 26 AND high < 30),
    (3, 'cold', 'caution', low, low <= 3),
    (4, 'rain', 'caution', rain, rain >= 50),
    (5, 'snow', 'warning', NULL, snow),
    (6, 'wind_cycling', 'warning', wind, family = 'cycling' AND wind >= 40),
    (7, 'wind_exposed', 'caution', wind, family <> 'cycling' AND wind >= 50),
    (8, 'long_foot', 'caution', NULL, family = 'foot' AND distance_km >= 18),
    (9, 'climbing', 'caution', NULL, family = 'cycling' AND distance_km <> 0 AND ascent_m >= 1200),
    (10, 'hot_long', 'warning', NULL, high >= 30 AND distance_km >= 15 AND litres < 2),
    (11, 'no_forecast', 'info', NULL, NOT is_forecast)) rules(rule_no, code, level, measure, holds)
WHERE holds
