-- uses: track_points, noted_tags
-- Every step (p to q) against every arc (a to b) at about its latitude.
WITH coded AS (
    SELECT *, tag || '=' || tag_value AS code FROM geo_features JOIN noted_tags ON tags[tag] = tag_value
    WHERE kind = 'node' OR kind = 'way' AND tag = 'access'
), vertices AS (
    SELECT feature_id, code, 0 AS nth, lat, lon FROM coded WHERE lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT feature_id, code, nth, vertex.lat, vertex.lon
    FROM (SELECT feature_id, code, unnest(outline) AS vertex, generate_subscripts(outline, 1) AS nth FROM coded)
), arcs AS (
    SELECT *, @km(a, b) / 111 + 0.001 AS arc_reach FROM (
        SELECT feature_id, code, {lat: lat, lon: lon} AS a,
            coalesce(lead(a) OVER (PARTITION BY feature_id, code ORDER BY nth), a) AS b
        FROM vertices)
), steps AS (
    SELECT *, @km(p, q) / 111 AS step_reach FROM (
        SELECT gpx_path, row_number() OVER (PARTITION BY gpx_path ORDER BY trk, seg, pt) AS nth,
            {lat: lat, lon: lon} AS q, coalesce(lag(q) OVER (PARTITION BY gpx_path, trk, seg ORDER BY pt), q) AS p
        FROM track_points)
), ends AS (
    -- Each end (e) of either, seen from the other (s to t).
    SELECT gpx_path, nth, feature_id, code, a, b, unnest([
        {of_step: true, e: p, s: a, t: b}, {of_step: true, e: q, s: a, t: b},
        {of_step: false, e: a, s: p, t: q}, {of_step: false, e: b, s: p, t: q}], max_depth := 2)
    FROM steps JOIN arcs ON a.lat - arc_reach <= p.lat + step_reach AND p.lat - step_reach <= a.lat + arc_reach
    WHERE @km(p, a) <= (arc_reach + step_reach) * 112
), seen AS (
    SELECT *, @bearing(s, e) - @bearing(s, t) AS at_s, @bearing(t, e) - @bearing(t, s) AS at_t,
        if(s = t, 0, 6371 * asin(sin(@km(s, e) / 6371) * sin(at_s))) AS aside_km,
        if(s <> t AND cos(at_s) > 0 AND cos(at_t) > 0, abs(aside_km), least(@km(s, e), @km(t, e))) AS end_km
    FROM ends
), sides AS (
    SELECT gpx_path, nth, feature_id, code, a, b, of_step, min(end_km) AS side_km,
        min(aside_km) < -1e-8 AND max(aside_km) > 1e-8 AS straddles
    FROM seen GROUP BY ALL
), measured AS (
    SELECT gpx_path, nth, feature_id, code, a, b, if(bool_and(straddles), 0, min(side_km)) AS km FROM sides GROUP BY ALL
)
SELECT gpx_path, code, count(DISTINCT feature_id) AS features,
    count(DISTINCT feature_id) FILTER (round(km, 6) = 0) AS crossed, min(nth) AS first_point, min(km) AS nearest_km
FROM measured
WHERE round(km, 6) <= 0.1
GROUP BY gpx_path, code
