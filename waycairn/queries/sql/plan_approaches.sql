-- uses: last_replies, travel_legs
WITH legs AS (SELECT * FROM travel_legs SEMI JOIN last_replies USING (reply_id))
SELECT p.plan_id, activity_start, @km(departure_origin, activity_start) AS km,
    coalesce(a.distance_km, b.distance_km) AS car_km, coalesce(a.duration_min, b.duration_min) AS car_min,
    if(km <= 20, c.distance_km, NULL) AS ride_km, if(km <= 20, c.duration_min, NULL) AS ride_min
FROM plan_requests p
LEFT JOIN legs a ON a.plan_id = p.plan_id AND a.service = 'drive_primary'
LEFT JOIN legs b ON b.plan_id = p.plan_id AND b.service = 'drive_secondary'
LEFT JOIN legs c ON c.plan_id = p.plan_id AND c.service = 'cycle'
WHERE departure_origin.lat <> 0 OR departure_origin.lon <> 0
