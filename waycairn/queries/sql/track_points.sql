-- Cuts documents at their tags, and takes a closed root element as the sign of a whole file.
WITH segments AS (
    SELECT gpx_path, (t - 1)::INT AS trk, (s - 1)::INT AS seg, regexp_split_to_array(segment, '<trkpt\b')[2:] AS texts
    FROM (
        SELECT gpx_path, t, unnest(parts) AS segment, generate_subscripts(parts, 1) AS s
        FROM (
            SELECT gpx_path, t, if(track LIKE '%<trkseg%', regexp_split_to_array(track, '<trkseg\b')[2:], ['']) AS parts
            FROM (
                SELECT gpx_path, unnest(tracks) AS track, generate_subscripts(tracks, 1) AS t
                FROM (SELECT *, regexp_split_to_array(gpx_xml, '<trk\b')[2:] AS tracks FROM gpx_files)
                WHERE regexp_matches(gpx_xml, '</gpx>\s*$'))))
),
points AS (
    SELECT gpx_path, trk, seg, (p - 1)::INT AS pt,
        try_cast(regexp_extract(point, '^[^>]* lat="([^"]*)"', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(point, '^[^>]* lon="([^"]*)"', 1) AS DOUBLE) AS lon,
        try_cast(regexp_extract(split_part(point, '</trk', 1), '<ele>([^<]*)<', 1) AS DOUBLE) AS ele
    FROM (SELECT gpx_path, trk, seg, unnest(texts) AS point, generate_subscripts(texts, 1) AS p FROM segments)
)
SELECT * FROM points
WHERE gpx_path NOT IN (SELECT gpx_path FROM points WHERE lat IS NULL OR lon IS NULL)
    AND gpx_path IN (
        SELECT gpx_path FROM segments GROUP BY gpx_path
        HAVING first(len(texts) ORDER BY trk, seg) > 0 AND last(len(texts) ORDER BY trk, seg) > 0)
