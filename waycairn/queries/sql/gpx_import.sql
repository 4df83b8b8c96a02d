-- uses: track_steps
WITH ends AS (
    SELECT gpx_path, count(*) AS point_count,
        first({'lat': lat, 'lon': lon} ORDER BY trk, seg, pt) AS a,
        last({'lat': lat, 'lon': lon} ORDER BY trk, seg, pt) AS z,
        coalesce(sum(length_m), 0) / 1000 AS km,
        round(coalesce(sum(climb_m), 0), 3) AS up, round(coalesce(sum(drop_m), 0), 3) AS down
    FROM track_points LEFT JOIN track_steps USING (gpx_path, trk, seg, pt)
    GROUP BY gpx_path
)
SELECT gpx_path, point_count IS NOT NULL AS readable, point_count, @rounded(km, 2) AS distance_km,
    @rounded(up, 0) AS ascent_m, @rounded(down, 0) AS descent_m,
    a.lat AS start_lat, a.lon AS start_lon, z.lat AS end_lat, z.lon AS end_lon,
    CASE WHEN readable THEN @km(a, z) < 0.3 END AS is_loop
FROM gpx_files LEFT JOIN ends USING (gpx_path)
