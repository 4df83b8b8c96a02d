-- uses: latest_run
WITH starts AS (
    SELECT DISTINCT event_id, ts,
        @json(payload) ->> '$.activity_start.label' AS place,
        (@json(payload) ->> '$.activity_start.lat')::DOUBLE AS lat,
        (@json(payload) ->> '$.activity_start.lon')::DOUBLE AS lon
    FROM audit_log, latest_run
    WHERE action = 'submit_inputs' AND replace(ts, '+00:00', '')::TIMESTAMP >= run_ts::TIMESTAMP - INTERVAL 7 DAY
)
SELECT * FROM starts WHERE place <> '' AND abs(lat) > 0.001 AND lon <> 0
