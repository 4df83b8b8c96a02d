-- uses: payload_names
SELECT place, lat, lon, poi, replace(r.source, '_geosearch', '') AS source, ingested_at
FROM place_responses r JOIN payload_names n ON digest = md5(payload) AND n.source = r.source
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY ingested_at, place, poi ORDER BY rank, lat, lon) = 1
