-- Each plan's latest reading per provider and day in the grid cell of its start.
SELECT plan_id, w.*
FROM plan_requests
JOIN weather_days w
    ON floor(lat * 10) = floor(activity_start.lat * 10) AND floor(lon * 10) = floor(activity_start.lon * 10)
    AND strftime(valid_on, '%m-%d') = strftime(activity_date, '%m-%d')
QUALIFY row_number() OVER (PARTITION BY plan_id, provider, valid_on ORDER BY issued_at DESC, reading_id DESC) = 1
