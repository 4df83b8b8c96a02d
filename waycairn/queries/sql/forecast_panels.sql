-- uses: good_replies
WITH days AS (
    SELECT *, nullif(doc ->> '$.daily.sunrise[0]', '') AS sunrise, nullif(doc ->> '$.daily.sunset[0]', '') AS sunset
    FROM good_replies
    WHERE service = 'forecast' AND json_type(doc) = 'OBJECT'
)
SELECT reply_id, plan_id,
    (doc ->> '$.daily.temperature_2m_min[0]')::DOUBLE AS temp_min_c,
    (doc ->> '$.daily.temperature_2m_max[0]')::DOUBLE AS temp_max_c,
    (doc ->> '$.daily.wind_speed_10m_max[0]')::DOUBLE AS wind_kmh,
    (doc ->> '$.daily.wind_gusts_10m_max[0]')::DOUBLE AS gust_kmh,
    (doc ->> '$.daily.precipitation_probability_max[0]')::DOUBLE AS rain_prob_pct,
    (doc ->> '$.daily.uv_index_max[0]')::DOUBLE AS uv_index,
    coalesce((doc ->> '$.daily.snowfall_sum[0]')::DOUBLE > 0, false) AS snow,
    true AS is_forecast,
    CASE WHEN coalesce(sunrise, sunset) IS NOT NULL
        THEN 'Sunrise ' || coalesce(sunrise[12:], 'n/a') || ', sunset ' || coalesce(sunset[12:], 'n/a') END AS sun_note
FROM days
