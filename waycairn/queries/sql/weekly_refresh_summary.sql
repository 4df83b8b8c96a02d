-- uses: weekly_refresh
SELECT run_ts,
    (SELECT count(*) FROM refresh_places) AS places,
    (SELECT count(*) FROM demand_places) AS demand_events,
    (SELECT count(*) FROM refresh_bronze) AS bronze_rows,
    (SELECT count(*) FROM refresh_bronze WHERE status <> 200) AS failed_rows,
    (SELECT count(*) FROM refresh_silver) AS silver_rows,
    (SELECT count(*) FROM weekly_refresh) AS gold_places,
    (SELECT count(*) FROM weekly_refresh) AS vectors
FROM latest_run
