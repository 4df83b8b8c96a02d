-- uses: plan_approaches
SELECT plan_id, 'car' AS travel_mode, coalesce(car_km, @rounded(km, 1)) AS distance_km,
    coalesce(car_min, @rounded(km / 50 * 60, 0)) AS duration_min, 'parking; loop_parking' AS notes,
    NULL::DOUBLE AS cycle_km, NULL::DOUBLE AS cycle_min
FROM plan_approaches
UNION ALL
SELECT plan_id, 'public_transport', @rounded(km, 1), 0,
    if(km <= 60, 'commuter', 'intercity') || '; bike_carriage', NULL, NULL
FROM plan_approaches
UNION ALL
SELECT plan_id, 'other', @rounded(km, 1), 0, if(ride_km IS NULL, '', 'cycle; ') || 'car_share; taxi', ride_km, ride_min
FROM plan_approaches
