SELECT date_trunc('week', make_timestamp(epoch_us(submitted_at)))::DATE AS week, activity_type,
    count(DISTINCT plan_id) AS requested,
    count(DISTINCT plan_id) FILTER (action = 'draft_ready') AS drafted,
    count(DISTINCT plan_id) FILTER (action IN ('approve', 'modify', 'regenerate_section', 'save_draft', 'reject',
        'acknowledge', 'share', 'schedule_reminder')) AS decided,
    count(DISTINCT plan_id) FILTER (action = 'approve') AS approved,
    count(DISTINCT plan_id) FILTER (action = 'pdf_generated') AS reported
FROM plan_requests LEFT JOIN audit_log USING (plan_id)
GROUP BY ALL
