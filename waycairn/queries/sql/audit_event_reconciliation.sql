-- uses: plan_events
WITH audited AS (SELECT DISTINCT * FROM audit_log),
published AS (SELECT DISTINCT * FROM plan_events),
marks(plan_id, check_name, expected, found) AS (
    SELECT plan_id, 'submitted', 1, 0 FROM plan_requests
    UNION ALL SELECT plan_id, 'submitted', 0, 1 FROM audited WHERE action = 'submit_inputs'
    UNION ALL SELECT plan_id, 'drafted', 1, 0 FROM audited WHERE action = 'draft_ready'
    UNION ALL SELECT plan_id, 'drafted', 0, 1 FROM published WHERE stage = 'compose'
    UNION ALL SELECT plan_id, 'decided', 1, 0 FROM audited WHERE action IN (
        'approve', 'modify', 'regenerate_section', 'save_draft', 'reject', 'acknowledge', 'share', 'schedule_reminder')
    UNION ALL SELECT plan_id, 'decided', 0, 1 FROM published WHERE stage = 'hitl_decision'
    UNION ALL SELECT plan_id, 'reported', 1, 0 FROM audited WHERE action = 'approve'
    UNION ALL SELECT plan_id, 'reported', 0, 1 FROM audited WHERE action = 'pdf_generated'
)
SELECT plan_id, check_name, sum(m.expected)::BIGINT AS expected, sum(m.found)::BIGINT AS found
FROM marks m
GROUP BY plan_id, check_name
HAVING sum(m.expected) <> sum(m.found)
