-- uses: localized_risk_messages, equipment_checklist, access_notes, cited_articles
WITH summaries AS (
    SELECT plan_id, activity_type, weather_source,
        [activity_date::VARCHAR, (TIME '00:00' + to_seconds(start_time)) || ' to ' || (TIME '00:00' + to_seconds(end_time))]
        || [if(p.label = '', p.lat || ', ' || p.lon, p.label) FOR p IN [activity_start, activity_end]]
        || [printf('%.2f', distance_km), if(is_loop, 'Loop', 'Point to point'), route_source] AS fields
    FROM plan_requests JOIN resolve_routes USING (plan_id) JOIN resolve_weather USING (plan_id)
),
lines(plan_id, turn, nth, section, content) AS (
    SELECT plan_id, 1, 1, 'header', activity_type FROM summaries
    UNION ALL SELECT plan_id, 2, generate_subscripts(fields, 1), 'summary', unnest(fields) FROM summaries
    UNION ALL SELECT plan_id, 3, 1, 'weather', weather_source FROM summaries
    UNION ALL SELECT plan_id, 4, ord, 'checklist', item FROM equipment_checklist
    UNION ALL SELECT plan_id, 5, rule_no, 'safety', '[' || upper(level) || '] ' || message FROM localized_risk_messages
    UNION ALL SELECT plan_id, 6, ord, 'access', code FROM access_notes
    UNION ALL SELECT plan_id, 7, ord, 'sources', url FROM cited_articles WHERE url IS NOT NULL
    UNION ALL SELECT plan_id, 8, 1, 'advisory', '' FROM summaries
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY turn, nth)::INT AS line_no, section, content
FROM lines
