-- uses: intake_fields
WITH typed AS (
    SELECT form_id, activity_type, other_characteristics,
        CASE WHEN activity_date = '' THEN make_timestamp(epoch_us(submitted_at))::DATE
            WHEN regexp_full_match(activity_date, '\d{4}-\d\d-\d\d') AND activity_date NOT LIKE '0000%'
            THEN try_cast(activity_date AS DATE) END AS on_day,
        [CASE WHEN regexp_full_match(t, '([01]\d|2[0-3])(:[0-5]\d){1,2}') THEN epoch(try_cast(t AS TIME))::INT END
            FOR t IN [coalesce(nullif(start_time, ''), '09:00'), coalesce(nullif(end_time, ''), '14:00')]] AS times
    FROM intake_fields JOIN intake_forms USING (form_id)
)
SELECT form_id,
    if(activity_type IN ('cycling_road', 'cycling_gravel', 'cycling_mtb', 'hiking', 'trail_running', 'tennis',
        'padel', 'climbing', 'kayaking', 'cultural'), activity_type, 'hiking') AS activity_type,
    on_day AS activity_date, times[1] AS start_time, times[2] AS end_time, other_characteristics,
    CASE WHEN on_day IS NULL THEN 'activity_date' WHEN times[1] IS NULL THEN 'start_time'
        WHEN times[2] IS NULL THEN 'end_time' END AS error
FROM typed
