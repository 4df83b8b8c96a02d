-- Each plan's last reply from each service.
SELECT plan_id, service, max(reply_id) AS reply_id FROM service_replies GROUP BY ALL
