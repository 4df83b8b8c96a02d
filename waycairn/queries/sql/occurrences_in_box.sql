-- uses: plan_starts
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY round(@km(p, s), 6), sighting_id)::INT AS ord,
    sighting_id, coalesce(nullif(species, ''), nullif(scientific_name, '')) AS name
FROM plan_starts p, (SELECT DISTINCT * FROM sightings) s
WHERE source = 'gbif' AND basis_of_record = 'HUMAN_OBSERVATION'
    AND s.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1 AND s.lon BETWEEN p.lon - 0.1 AND p.lon + 0.1
QUALIFY ord <= 40
