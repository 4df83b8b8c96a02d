-- uses: silver_history
SELECT place, lat, lon, count(DISTINCT poi) AS poi_count,
    place || ': ' || string_agg(DISTINCT poi, ', ' ORDER BY poi) AS doc_text, 768 AS vector_dim
FROM silver_history
GROUP BY place, lat, lon
