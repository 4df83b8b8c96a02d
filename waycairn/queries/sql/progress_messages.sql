-- uses: risk_flags, access_notes, merged_pois, likely_species, plan_approaches
WITH messages(plan_id, stage, message) AS (
    SELECT plan_id, 'route', printf('{"distance_km": %s, "source": "%s"}', distance_km::VARCHAR, route_source)
    FROM resolve_routes
    UNION ALL
    SELECT plan_id, 'weather', printf('{"source": "%s", "is_forecast": %s}', weather_source, is_forecast::VARCHAR)
    FROM resolve_weather
    UNION ALL
    SELECT plan_id, 'access', printf('{"count": %d}', count(*)) FROM access_notes GROUP BY plan_id
    UNION ALL
    SELECT plan_id, 'culture', printf('{"pois": %d, "species": %d}',
        (SELECT count(*) FROM merged_pois x WHERE x.plan_id = r.plan_id),
        (SELECT count(*) FROM likely_species x WHERE x.plan_id = r.plan_id))
    FROM plan_requests r
    UNION ALL
    SELECT plan_id, 'transport', '{"modes": ["car", "public_transport", "other"]}' FROM plan_approaches
    UNION ALL
    SELECT plan_id, 'recommend', printf('{"flags": %d}', count(code))
    FROM plan_requests LEFT JOIN risk_flags USING (plan_id) GROUP BY plan_id
    UNION ALL
    SELECT plan_id, 'compose', '{"status": "draft"}' FROM plan_requests
)
SELECT 'outing/plan/' || plan_id || '/' || stage AS topic, message FROM messages
