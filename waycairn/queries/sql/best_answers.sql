-- uses: latest_run
SELECT place, source, status, payload
FROM place_responses JOIN latest_run ON ingested_at = run_ts
QUALIFY row_number() OVER (
    PARTITION BY place, source ORDER BY status = 200 DESC, status DESC, payload DESC NULLS LAST) = 1
