-- uses: gpx_import, last_replies, routed_paths
WITH plans AS (SELECT *, @km(activity_start, activity_end) AS km FROM plan_requests)
SELECT p.plan_id,
    CASE WHEN readable THEN 'user_gpx' WHEN r.reply_id IS NOT NULL THEN 'openrouteservice'
        WHEN l.reply_id IS NOT NULL THEN 'estimate' ELSE 'straight-line-estimate' END AS route_source,
    coalesce(g.distance_km, r.distance_km, @rounded(km, 2)) AS distance_km,
    coalesce(g.ascent_m, r.ascent_m, 0) AS ascent_m, coalesce(g.descent_m, r.descent_m, 0) AS descent_m,
    coalesce(g.point_count, r.point_count, 0) AS point_count,
    coalesce(g.is_loop, route_source <> 'estimate' AND km < 0.3) AS is_loop,
    coalesce(nullif(activity_start.label, ''), 'Start point') AS meeting_point
FROM plans p
LEFT JOIN gpx_import g USING (gpx_path)
LEFT JOIN last_replies l ON l.plan_id = p.plan_id AND service = 'route'
LEFT JOIN routed_paths r ON r.reply_id = l.reply_id
