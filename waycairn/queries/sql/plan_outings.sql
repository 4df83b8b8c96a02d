-- uses: risk_flags, altitude_warnings, plan_place_facts, hydration, transport_figures
-- uses: access_notes, merged_pois, likely_species, equipment_checklist
SELECT plan_id, 'draft' AS status, route_source, r.distance_km, ascent_m, is_loop, weather_source, temp_min_c,
    temp_max_c, altitude_m, history, landscape, litres, car.distance_km AS car_km, car.duration_min AS car_minutes,
    (SELECT string_agg(code, '; ' ORDER BY ord) FROM access_notes x WHERE x.plan_id = r.plan_id) AS access_codes,
    (SELECT coalesce(string_agg(name, '; ' ORDER BY ord), '') FROM merged_pois x WHERE x.plan_id = r.plan_id) AS pois,
    (SELECT coalesce(string_agg(name, '; ' ORDER BY ord), '') FROM likely_species x
        WHERE x.plan_id = r.plan_id) AS species,
    (SELECT string_agg(item, '; ' ORDER BY ord) FROM equipment_checklist x WHERE x.plan_id = r.plan_id) AS checklist,
    (SELECT coalesce(string_agg(code, '; ' ORDER BY rule_no), '') FROM risk_flags x
        WHERE x.plan_id = r.plan_id) AS risk_codes
FROM resolve_routes r
JOIN resolve_weather USING (plan_id)
JOIN plan_place_facts USING (plan_id)
JOIN hydration USING (plan_id)
LEFT JOIN altitude_warnings USING (plan_id)
LEFT JOIN (SELECT * FROM transport_figures WHERE travel_mode = 'car') car USING (plan_id)
