-- uses: plan_starts
-- Every start against every arc. A ring encloses a start if it winds around it an odd number of times.
WITH candidates AS (
    SELECT *, 'access' AS lookup FROM geo_features
    WHERE kind IN ('node', 'way') AND tags['access'] IS NOT NULL OR kind = 'node' AND tags['barrier'] IS NOT NULL
    UNION ALL
    SELECT *, 'area' FROM geo_features
    WHERE kind IN ('node', 'way') AND tags['leisure'] = 'nature_reserve'
        OR kind = 'relation' AND tags['boundary'] IN ('protected_area', 'national_park')
), vertices AS (
    SELECT lookup, feature_id, 0 AS nth, lat, lon FROM candidates WHERE lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT lookup, feature_id, nth, vertex.lat, vertex.lon
    FROM (SELECT lookup, feature_id, unnest(outline) AS vertex, generate_subscripts(outline, 1) AS nth FROM candidates)
), arcs AS (
    SELECT lookup, feature_id, {lat: lat, lon: lon} AS a,
        lookup = 'area' AND count(*) OVER (PARTITION BY lookup, feature_id) >= 3 AS is_ring,
        coalesce(lead(a) OVER along, if(is_ring, first(a) OVER along, a)) AS b
    FROM vertices
    WINDOW along AS (PARTITION BY lookup, feature_id ORDER BY nth)
), seen AS (
    SELECT plan_id, lookup, feature_id, is_ring, a <> b AS has_length, @km(p, a) AS to_a, @km(p, b) AS to_b,
        @bearing(a, p) - @bearing(a, b) AS at_a, @bearing(b, p) - @bearing(b, a) AS at_b,
        @bearing(p, b) - @bearing(p, a) AS at_start
    FROM plan_starts p, arcs
), measured AS (
    SELECT plan_id, lookup, feature_id, if(
        bool_and(is_ring AND to_a < 10000) AND round(sum(atan2(sin(at_start), cos(at_start))) / 2 / pi()) % 2 <> 0,
        0,
        min(if(has_length AND cos(at_a) > 0 AND cos(at_b) > 0,
            6371 * abs(asin(sin(to_a / 6371) * sin(at_a))), least(to_a, to_b)))) AS distance_km
    FROM seen GROUP BY ALL
)
SELECT plan_id, lookup,
    row_number() OVER (PARTITION BY plan_id, lookup ORDER BY round(distance_km, 6), feature_id)::INT AS ord,
    feature_id, name, tags['access'] AS access, tags['barrier'] AS barrier, distance_km
FROM measured JOIN geo_features USING (feature_id)
WHERE round(distance_km, 6) <= if(lookup = 'area', 8, 1.5)
QUALIFY ord <= if(lookup = 'area', 15, 30)
