-- uses: gold_documents
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT place, lat, lon, replace(nfc_normalize(lower(@stripped(place))), 'ς', 'σ') AS name,
        row_number() OVER (ORDER BY poi_count DESC, place, lat, lon) AS id
    FROM gold_documents
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM ranked a JOIN ranked b USING (name) WHERE round(@km(a, b), 6) <= 8
),
reached AS (SELECT id, id AS target FROM ranked UNION SELECT id, other FROM reached JOIN links ON one = target),
grouped AS (SELECT place, lat, lon, min(target) AS kept FROM reached JOIN ranked USING (id) GROUP BY ALL),
sizes AS (
    SELECT kept, count(DISTINCT (place, lat, lon)) AS members, count(DISTINCT poi) AS merged_poi_count
    FROM grouped JOIN silver_history USING (place, lat, lon) GROUP BY kept
)
SELECT g.place, g.lat, g.lon, k.place AS kept_place, k.lat AS kept_lat, k.lon AS kept_lon, members, merged_poi_count
FROM grouped g JOIN sizes USING (kept) JOIN ranked k ON k.id = kept
