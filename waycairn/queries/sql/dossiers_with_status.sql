-- uses: plan_outings, review_decisions
SELECT r.plan_id, activity_type, activity_date, route_source, distance_km, weather_source, pois, species, checklist,
    risk_codes, r.status, decided_at, last_decision, approvals AS reports,
    (SELECT max(ts) FROM valid_decisions d WHERE d.plan_id = r.plan_id AND decision = 'approve') AS approved_at
FROM review_decisions r JOIN plan_outings USING (plan_id) JOIN plan_requests USING (plan_id)
