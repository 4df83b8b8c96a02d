-- uses: geocode_names, track_endpoint_labels
WITH sides AS (
    SELECT form_id, intake_mode, unnest(['start', 'end']) AS side, unnest([activity_start, activity_end]) AS typed,
        unnest([start_lat, end_lat]) AS track_lat, unnest([start_lon, end_lon]) AS track_lon,
        unnest([start_label, end_label]) AS track_label
    FROM intake_forms JOIN intake_fields USING (form_id) LEFT JOIN track_endpoint_labels USING (gpx_path)
),
decided AS (
    SELECT form_id, side, intake_mode = 'template' AND @stripped(typed) = '' AS blank,
        track_lat IS NOT NULL AND (blank OR intake_mode = 'conversational') AS by_track,
        if(by_track, track_lat, g.lat) AS lat, if(by_track, track_lon, g.lon) AS lon,
        CASE WHEN by_track THEN track_label WHEN blank THEN '' ELSE typed END AS label,
        CASE WHEN by_track THEN 'track' WHEN feature_id IS NULL THEN 'unresolved' ELSE 'gazetteer' END AS mark
    FROM sides JOIN geocode_names g ON g.label = typed
)
SELECT form_id, a.lat AS start_lat, a.lon AS start_lon, a.label AS start_label, a.mark AS start_from,
    z.lat AS end_lat, z.lon AS end_lon, z.label AS end_label, z.mark AS end_from
FROM decided a JOIN decided z USING (form_id)
WHERE a.side = 'start' AND z.side = 'end'
