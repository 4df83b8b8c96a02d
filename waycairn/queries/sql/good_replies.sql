-- The successful replies whose payload is JSON.
SELECT reply_id, plan_id, service, @json(payload) AS doc FROM service_replies WHERE status = 200 AND json_valid(payload)
