-- uses: payload_names
SELECT place, lat, lon, count(DISTINCT poi) AS poi_count,
    place || ': ' || string_agg(DISTINCT poi, ', ' ORDER BY poi) AS doc_text,
    min(ingested_at) AS first_run, max(ingested_at) AS last_run
FROM place_responses r JOIN payload_names n ON digest = md5(payload) AND n.source = r.source
WHERE status = 200
GROUP BY place, lat, lon
