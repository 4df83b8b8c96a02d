-- uses: plan_starts, feature_vertices
WITH nearest AS (
    SELECT plan_id, feature_id, name,
        row_number() OVER (PARTITION BY plan_id ORDER BY min(round(@km(p, f), 6)), feature_id) AS nth
    FROM plan_starts p, feature_vertices f
    WHERE round(@km(p, f), 6) <= 8 AND (kind IN ('node', 'way') AND tags['leisure'] = 'nature_reserve'
        OR kind = 'relation' AND tags['boundary'] IN ('protected_area', 'national_park'))
    GROUP BY plan_id, feature_id, name
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY min(nth))::INT AS ord,
    name, arg_min(feature_id, nth) AS feature_id
FROM nearest
WHERE nth <= 15 AND name <> ''
GROUP BY plan_id, name
