WITH events AS (SELECT topic, message, ts, count(*) AS copies FROM stage_events GROUP BY ALL)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    if(regexp_full_match(topic, 'outing/plan/[^/]+/[^/]+'), split_part(topic, '/', 4), '(malformed)') AS stage,
    sum(copies)::BIGINT AS deliveries, count(*) AS events,
    count(*) FILTER (json_type(@json(message)) IS DISTINCT FROM 'OBJECT') AS unreadable
FROM events
GROUP BY ALL
