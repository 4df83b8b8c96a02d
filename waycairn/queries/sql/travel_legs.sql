-- uses: good_replies
WITH legs AS (
    SELECT *, json_extract(doc, if(service = 'drive_secondary', '$.routes[0]', '$.routes[0].summary')) AS leg,
        (leg ->> 'distance')::DOUBLE / 1000 AS km, (leg ->> 'duration')::DOUBLE / 60 AS mins
    FROM good_replies
    WHERE service IN ('drive_primary', 'drive_secondary', 'cycle')
)
SELECT reply_id, plan_id, service, @rounded(km, 1) AS distance_km, @rounded(mins, 0) AS duration_min
FROM legs
WHERE km IS NOT NULL AND mins IS NOT NULL
