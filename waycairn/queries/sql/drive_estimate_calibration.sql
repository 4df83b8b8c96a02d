-- uses: plan_approaches
WITH trips AS (SELECT * FROM plan_approaches WHERE activity_start.lat <> 0 OR activity_start.lon <> 0),
fit AS (
    SELECT coalesce(sum(km * car_min) / nullif(sum(km * km), 0), 1.2) AS minutes_per_km, count(*) AS trained_on
    FROM trips
    WHERE car_min IS NOT NULL
)
SELECT plan_id, km AS straight_km, minutes_per_km, trained_on, km * minutes_per_km AS predicted_min
FROM trips, fit
WHERE car_min IS NULL
