-- uses: track_points, feature_vertices
WITH coded AS (
    SELECT feature_id, lat, lon, 'access=' || tags['access'] AS code FROM feature_vertices
    WHERE kind IN ('node', 'way') AND tags['access'] IN ('private', 'no', 'permit')
    UNION ALL
    SELECT feature_id, lat, lon, 'barrier=' || tags['barrier'] FROM feature_vertices
    WHERE kind = 'node' AND tags['barrier'] IN ('gate', 'lift_gate', 'bollard')
),
walked AS (SELECT *, row_number() OVER (PARTITION BY gpx_path ORDER BY trk, seg, pt) AS nth FROM track_points)
SELECT gpx_path, code, count(DISTINCT feature_id) AS features, min(nth) AS first_point, min(@km(p, f)) AS nearest_km
FROM walked p JOIN coded f ON f.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
WHERE round(@km(p, f), 6) <= 0.1
GROUP BY gpx_path, code
