WITH deciding AS (
    SELECT * FROM audit_log WHERE action IN ('approve', 'reject')
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT plan_id, CASE action WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' ELSE 'draft' END AS status,
    event_id, ts AS decided_ts
FROM (SELECT DISTINCT plan_id FROM audit_log) LEFT JOIN deciding USING (plan_id)
