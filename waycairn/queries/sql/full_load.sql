-- uses: bronze_ingest, payload_names
WITH bronze AS (
    SELECT r.* FROM place_responses r, latest_run WHERE ingested_at < run_ts
    UNION ALL
    SELECT * FROM bronze_ingest
),
silver AS (
    SELECT place, lat, lon, poi
    FROM bronze JOIN payload_names n ON digest = md5(payload) AND n.source = 'wikipedia_geosearch'
    QUALIFY row_number() OVER (PARTITION BY place, poi ORDER BY ingested_at, lat, lon) = 1
)
SELECT place, lat, lon, count(*) AS poi_count, place || ': ' || string_agg(poi, ', ' ORDER BY poi) AS doc_text
FROM silver
GROUP BY place, lat, lon
