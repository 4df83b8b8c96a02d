-- uses: track_points
WITH steps AS (
    SELECT b.gpx_path, b.trk, b.seg, b.pt, @km(a, b) * 1000 AS flat, coalesce(b.ele - a.ele, 0) AS rise
    FROM track_points a
    JOIN track_points b ON a.gpx_path = b.gpx_path AND a.trk = b.trk AND a.seg = b.seg AND a.pt + 1 = b.pt
)
SELECT gpx_path, trk, seg, pt, sqrt(flat * flat + rise * rise) AS length_m,
    greatest(rise, 0) AS climb_m, greatest(0 - rise, 0) AS drop_m
FROM steps
