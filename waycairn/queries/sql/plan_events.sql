-- The stage events with a well-formed topic.
SELECT split_part(topic, '/', 3) AS plan_id, split_part(topic, '/', 4) AS stage, message, ts
FROM stage_events
WHERE regexp_full_match(topic, 'outing/plan/[^/]+/[^/]+')
