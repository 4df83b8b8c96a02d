-- uses: plan_starts
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY votes DESC NULLS LAST, sighting_id)::INT AS ord,
    sighting_id, votes, coalesce(nullif(common_name, ''), nullif(scientific_name, '')) AS name
FROM plan_starts p JOIN (SELECT DISTINCT * FROM sightings) s ON s.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1
WHERE source = 'inaturalist' AND quality_grade = 'research' AND s.lon IS NOT NULL AND round(@km(p, s), 6) <= 10
QUALIFY ord <= 30
