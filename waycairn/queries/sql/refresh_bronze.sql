-- uses: refresh_places, best_answers
SELECT place, lat, lon, source, coalesce(a.status, -1) AS status,
    if(a.status IS NULL, 'no response', a.payload) AS payload, run_ts AS ingested_at
FROM refresh_places
CROSS JOIN latest_run
CROSS JOIN (VALUES ('wikipedia_geosearch'), ('inaturalist'), ('gbif')) s(source)
LEFT JOIN best_answers a USING (place, source)
