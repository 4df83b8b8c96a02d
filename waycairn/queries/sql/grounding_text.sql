-- uses: plan_place_facts, merged_pois, likely_species
SELECT plan_id,
    concat_ws(chr(10), 'History and context: ' || nullif(history, ''), 'Landscape: ' || nullif(landscape, ''),
        (SELECT 'Points of interest: ' || string_agg(name, ', ' ORDER BY ord) FROM merged_pois m
            WHERE m.plan_id = r.plan_id AND ord <= 6),
        (SELECT 'Likely species nearby: ' || string_agg(name, ', ' ORDER BY ord) FROM likely_species s
            WHERE s.plan_id = r.plan_id AND ord <= 6)) AS grounding,
    CASE lang WHEN 'en' THEN NULL WHEN 'de' THEN 'German' WHEN 'fr' THEN 'French' WHEN 'es' THEN 'Spanish'
        WHEN 'it' THEN 'Italian' WHEN 'pl' THEN 'Polish' WHEN 'ro' THEN 'Romanian' WHEN 'nl' THEN 'Dutch'
        WHEN 'pt' THEN 'Portuguese' WHEN 'el' THEN 'Greek' ELSE 'English' END AS hint_language
FROM plan_requests r JOIN plan_place_facts USING (plan_id)
