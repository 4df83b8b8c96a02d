-- uses: plan_events
WITH firsts AS (
    SELECT plan_id, stage, min(ts) AS ts, stage IN ('route', 'weather') AS early,
        stage IN ('recommend', 'access', 'culture') AS late
    FROM plan_events
    GROUP BY plan_id, stage
),
plans AS (
    SELECT plan_id, count(*) FILTER (early) = 2 AS recommend_ready, max(ts) FILTER (early) AS early_ts,
        count(*) FILTER (late) = 3 AS compose_ready, max(ts) FILTER (late) AS late_ts, list(stage) AS seen
    FROM firsts
    GROUP BY plan_id
)
SELECT plan_id, recommend_ready, if(recommend_ready, early_ts, NULL) AS recommend_at,
    compose_ready, if(compose_ready, late_ts, NULL) AS compose_at,
    coalesce(array_to_string(
        [s FOR s IN ['access', 'culture', 'recommend', 'route', 'weather'] IF NOT list_contains(seen, s)], '; '), '')
        AS missing_stages
FROM plans
