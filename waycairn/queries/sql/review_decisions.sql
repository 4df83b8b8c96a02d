-- uses: valid_decisions
SELECT plan_id,
    CASE last(decision ORDER BY ts, decision) FILTER (decision IN ('approve', 'reject'))
        WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' ELSE 'draft' END AS status,
    max(ts) FILTER (decision IN ('approve', 'reject')) AS decided_at, count(decision) AS decisions,
    count(*) FILTER (decision = 'approve') AS approvals,
    last(decision ORDER BY ts, decision, note) AS last_decision, last(note ORDER BY ts, decision, note) AS last_note
FROM plan_requests LEFT JOIN valid_decisions USING (plan_id)
GROUP BY plan_id
