-- uses: silver_history
WITH sets AS (SELECT place, ingested_at, list(poi) AS now FROM silver_history GROUP BY ALL),
compared AS (
    SELECT *, lag(ingested_at) OVER runs AS previous_run, coalesce(lag(now) OVER runs, []) AS previous,
        coalesce(flatten(list(now) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM sets
    WINDOW runs AS (PARTITION BY place ORDER BY ingested_at)
)
SELECT place, ingested_at, previous_run, len(now) AS pois,
    len(now) - len(list_intersect(now, previous)) AS added,
    len(previous) - len(list_intersect(now, previous)) AS removed,
    len(now) - len(list_intersect(now, earlier)) AS first_seen
FROM compared
