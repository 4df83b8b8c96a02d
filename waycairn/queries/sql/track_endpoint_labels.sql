-- uses: gpx_import, located_features
WITH spots AS (
    SELECT gpx_path, 'start' AS side, start_lat AS lat, start_lon AS lon FROM gpx_import WHERE readable
    UNION ALL
    SELECT gpx_path, 'end', end_lat, end_lon FROM gpx_import WHERE readable
),
named AS (
    SELECT gpx_path, side, [part FOR part IN [name, tags['tourism'], tags['leisure'], tags['natural'], tags['road'],
        tags['hamlet'], tags['village'], tags['town'], tags['city']] IF part <> ''][1] AS label
    FROM spots s JOIN located_features f ON kind = 'locality' AND round(@km(s, f), 6) <= 5
    QUALIFY row_number() OVER (PARTITION BY gpx_path, side ORDER BY round(@km(s, f), 6), feature_id) = 1
)
SELECT g.gpx_path, start_lat, start_lon, coalesce(a.label, '') AS start_label,
    if(start_label = '', printf('%.4f, %.4f', start_lat, start_lon), start_label) AS start_shown,
    end_lat, end_lon, coalesce(if(is_loop, a.label, z.label), '') AS end_label,
    if(end_label = '', printf('%.4f, %.4f', end_lat, end_lon), end_label) AS end_shown
FROM gpx_import g
LEFT JOIN named a ON a.gpx_path = g.gpx_path AND a.side = 'start'
LEFT JOIN named z ON z.gpx_path = g.gpx_path AND z.side = 'end'
WHERE readable
