-- uses: payload_names
SELECT place, lat, lon, poi, 'wikipedia' AS source, ingested_at
FROM place_responses JOIN payload_names n ON digest = md5(payload) AND n.source = 'wikipedia_geosearch'
QUALIFY row_number() OVER (PARTITION BY place, poi ORDER BY ingested_at, lat, lon) = 1
