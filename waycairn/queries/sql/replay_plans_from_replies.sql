-- uses: flags_by_moment, access_notes_from_replies
SELECT plan_id, tier, weather_source, temp_min_c, temp_max_c, route_source, distance_km, litres,
    (SELECT coalesce(string_agg(code, '; ' ORDER BY rule_no), '') FROM flags_by_moment f
        WHERE f.plan_id = c.plan_id AND f.moment = c.moment) AS risk_codes,
    (SELECT string_agg(code, '; ' ORDER BY ord) FROM access_notes_from_replies a
        WHERE a.plan_id = c.plan_id) AS access_codes
FROM conditions_by_moment c JOIN resolve_routes USING (plan_id)
WHERE moment = 'replayed'
