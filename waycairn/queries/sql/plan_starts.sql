-- Where each plan starts.
SELECT plan_id, activity_start.lat AS lat, activity_start.lon AS lon FROM plan_requests
