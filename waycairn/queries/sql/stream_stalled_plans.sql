-- uses: plan_events
WITH steps AS (
    SELECT DISTINCT plan_id, stage, ts, ts <= min(ts) OVER (PARTITION BY plan_id) + INTERVAL 60 SECOND AS timely
    FROM plan_events
    WHERE plan_id <> 'unknown' AND stage IN ('request', 'route', 'weather', 'access', 'culture', 'recommend', 'compose')
), plans AS (
    SELECT plan_id, min(ts) AS opened_at, max(ts) FILTER (timely) AS last_progress_at, list(stage) FILTER (timely) AS seen,
        count(*) FILTER (NOT timely) AS overdue_events, min(ts) FILTER (stage = 'compose') AS composed_at
    FROM steps
    GROUP BY plan_id
)
SELECT plan_id, opened_at, last_progress_at,
    coalesce(array_to_string(
        [s FOR s IN ['access', 'culture', 'recommend', 'route', 'weather'] IF NOT list_contains(seen, s)], '; '), '')
        AS waiting_for,
    overdue_events, composed_at
FROM plans
WHERE NOT list_contains(seen, 'compose')
