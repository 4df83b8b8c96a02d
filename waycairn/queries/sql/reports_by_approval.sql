-- uses: review_decisions, report_lines
SELECT d.plan_id, row_number() OVER (PARTITION BY d.plan_id ORDER BY ts, note)::INT AS approval_no, ts AS approved_at,
    status = 'approved' AND approval_no = approvals AS is_current,
    (SELECT string_agg(content, chr(10) ORDER BY line_no) FROM report_lines x WHERE x.plan_id = d.plan_id) AS report_text,
    coalesce(nullif(texts['en'], ''), activity_type) AS title,
    (SELECT string_agg('(' || certainty || ') ' || code || ' [OpenStreetMap]', '; ' ORDER BY ord)
        FROM access_notes x WHERE x.plan_id = d.plan_id) AS access_text
FROM valid_decisions d
JOIN review_decisions USING (plan_id)
JOIN plan_requests USING (plan_id)
LEFT JOIN phrases ON text_key = activity_type
WHERE decision = 'approve'
