-- uses: plan_events
SELECT plan_id, ts, @json(message) ->> 'decision' AS decision, coalesce(@json(message) ->> 'note', '') AS note
FROM (SELECT DISTINCT * FROM plan_events WHERE stage = 'hitl_decision') SEMI JOIN plan_requests USING (plan_id)
WHERE decision IN ('approve', 'modify', 'regenerate_section', 'save_draft', 'reject', 'acknowledge', 'share',
    'schedule_reminder')
