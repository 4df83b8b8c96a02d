-- uses: plan_outings, ways_and_areas_in_reach, noted_tags, merged_pois
WITH codes AS (
    SELECT plan_id, tag || '=' || tag_value AS code, min(ord * 2 + turn) AS seen
    FROM ways_and_areas_in_reach JOIN noted_tags ON if(tag = 'access', access, barrier) = tag_value
    WHERE lookup = 'access'
    GROUP BY ALL
), sights AS (
    SELECT plan_id, 1 AS turn, ord, name FROM merged_pois WHERE origin <> 'area'
), names AS (
    SELECT * FROM sights
    UNION ALL
    SELECT plan_id, 2, min(ord), name FROM ways_and_areas_in_reach ANTI JOIN sights USING (plan_id, name)
    WHERE lookup = 'area' AND name <> ''
    GROUP BY plan_id, name
)
SELECT * REPLACE (
    (SELECT coalesce(string_agg(code, '; ' ORDER BY seen), 'none_found') FROM codes x
        WHERE x.plan_id = r.plan_id) AS access_codes,
    (SELECT coalesce(string_agg(name, '; ' ORDER BY turn, ord), '') FROM names x WHERE x.plan_id = r.plan_id) AS pois)
FROM plan_outings r
