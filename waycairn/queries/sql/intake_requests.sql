-- uses: resolve_endpoints, normalize_requests
SELECT form_id, printf('%012x', form_id) AS plan_id, lang, n.activity_type, n.activity_date, n.start_time,
    n.end_time, n.other_characteristics, g.lat AS origin_lat, g.lon AS origin_lon,
    if(intake_mode = 'template' AND @stripped(g.label) = '', '', g.label) AS origin_label,
    start_lat, start_lon, start_label, end_lat, end_lon, end_label,
    (start_lat <> 0 OR start_lon <> 0) AND (end_lat <> 0 OR end_lon <> 0) AS resolved, gpx_path
FROM intake_forms
JOIN normalize_requests n USING (form_id)
JOIN resolve_endpoints USING (form_id)
JOIN intake_fields USING (form_id)
JOIN geocode_names g ON g.label = departure_origin
WHERE n.error IS NULL
