-- uses: refresh_places, located_features
WITH records AS (SELECT DISTINCT * FROM sightings WHERE lat IS NOT NULL AND lon IS NOT NULL),
names AS (
    SELECT place, p.lat, p.lon, coalesce(name, '') AS poi, 'wikipedia' AS source, 1 AS turn
    FROM refresh_places p, located_features f
    WHERE kind = 'article' AND round(@km(p, f), 6) <= 8
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY round(@km(p, f), 6), feature_id) <= 8
    UNION ALL
    SELECT place, p.lat, p.lon, coalesce(nullif(common_name, ''), nullif(scientific_name, '')), source, 2
    FROM refresh_places p, records s
    WHERE source = 'inaturalist' AND quality_grade = 'research' AND round(@km(p, s), 6) <= 10
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY votes DESC NULLS LAST, sighting_id) <= 30
    UNION ALL
    SELECT place, p.lat, p.lon, coalesce(nullif(species, ''), nullif(scientific_name, '')), source, 3
    FROM refresh_places p, records s
    WHERE source = 'gbif' AND basis_of_record = 'HUMAN_OBSERVATION'
        AND s.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1 AND s.lon BETWEEN p.lon - 0.1 AND p.lon + 0.1
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY round(@km(p, s), 6), sighting_id) <= 40
)
SELECT place, lat, lon, poi, arg_min(source, turn) AS source, run_ts AS ingested_at
FROM names, latest_run
WHERE poi IS NOT NULL
GROUP BY place, lat, lon, poi, run_ts
