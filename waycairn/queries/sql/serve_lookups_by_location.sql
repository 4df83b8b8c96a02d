-- uses: plan_starts, located_features
WITH on_map AS (
    SELECT plan_id, count(*) FILTER (kind = 'article') AS articles,
        count(*) FILTER (kind = 'heritage' AND name <> '' AND tags['type'] IN (
            'Q839954', 'Q747074', 'Q23442', 'Q1194038', 'Q5588651', 'Q4022', 'Q179049', 'Q11292', 'Q3947')) AS heritage
    FROM plan_starts p, located_features f
    WHERE round(@km(p, f), 6) <= 8
    GROUP BY plan_id
), wildlife AS (
    SELECT plan_id, count(*) FILTER (source = 'inaturalist') AS observations,
        count(*) FILTER (source = 'gbif') AS occurrences,
        count(*) FILTER (observed_on IS NULL OR observed_on >= DATE '2024-01-01') AS new_sightings
    FROM plan_starts p, (SELECT DISTINCT * FROM sightings WHERE lat IS NOT NULL AND lon IS NOT NULL) s
    WHERE source = 'inaturalist' AND quality_grade = 'research' AND round(@km(p, s), 6) <= 10
        OR source = 'gbif' AND basis_of_record = 'HUMAN_OBSERVATION'
            AND s.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1 AND s.lon BETWEEN p.lon - 0.1 AND p.lon + 0.1
    GROUP BY plan_id
)
SELECT plan_id, coalesce(articles, 0) AS articles, coalesce(heritage, 0) AS heritage,
    coalesce(observations, 0) AS observations, coalesce(occurrences, 0) AS occurrences,
    coalesce(new_sightings, 0) AS new_sightings
FROM plan_starts LEFT JOIN on_map USING (plan_id) LEFT JOIN wildlife USING (plan_id)
