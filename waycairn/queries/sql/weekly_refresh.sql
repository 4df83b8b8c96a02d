-- uses: refresh_silver, silver_history
WITH silver AS (
    SELECT place, lat, lon, poi, true AS old FROM silver_history, latest_run WHERE ingested_at < run_ts
    UNION ALL
    SELECT *, false FROM refresh_silver
)
SELECT place, lat, lon, count(DISTINCT poi) AS poi_count,
    count(DISTINCT poi) - count(DISTINCT poi) FILTER (old) AS new_pois,
    place || ': ' || string_agg(DISTINCT poi, ', ' ORDER BY poi) AS doc_text, run_ts AS refreshed_at
FROM silver, latest_run
GROUP BY place, lat, lon, run_ts
