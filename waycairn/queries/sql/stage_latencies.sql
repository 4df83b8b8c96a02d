-- uses: plan_events
WITH firsts AS (SELECT plan_id, stage, epoch_us(min(ts)) AS micros FROM plan_events GROUP BY ALL)
SELECT later.stage, (later.micros - request.micros) / 1e6 AS latency_s
FROM firsts request JOIN firsts later USING (plan_id)
WHERE request.stage = 'request' AND later.stage <> 'request' AND plan_id <> 'unknown'
