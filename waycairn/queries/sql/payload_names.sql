-- The names that each distinct payload holds when it is read as each source's answer.
WITH documents AS (SELECT DISTINCT payload, @json(payload) AS doc FROM place_responses),
pages AS (SELECT payload, unnest(doc -> '$.query.geosearch[*]') AS page FROM documents),
results AS (SELECT payload, unnest(doc -> '$.results[*]') AS result FROM documents),
names AS (
    SELECT payload, 'wikipedia_geosearch' AS source, 1 AS rank, coalesce(page ->> 'title', '') AS poi FROM pages
    UNION ALL
    SELECT payload, 'inaturalist', 2,
        coalesce(nullif(result ->> '$.taxon.preferred_common_name', ''), nullif(result ->> '$.taxon.name', ''))
    FROM results
    UNION ALL
    SELECT payload, 'gbif', 3, coalesce(nullif(result ->> 'species', ''), nullif(result ->> 'scientificName', ''))
    FROM results
)
SELECT DISTINCT md5(payload) AS digest, source, rank, poi FROM names WHERE poi IS NOT NULL
