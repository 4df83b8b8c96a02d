-- uses: good_replies
SELECT reply_id, plan_id,
    (doc ->> '$.daily.temperature_2m_min[0]')::DOUBLE AS temp_min_c,
    (doc ->> '$.daily.temperature_2m_max[0]')::DOUBLE AS temp_max_c,
    (doc ->> '$.daily.wind_speed_10m_max[0]')::DOUBLE AS wind_kmh,
    NULL::DOUBLE AS rain_prob_pct, false AS snow, false AS is_forecast,
    'These figures are a seasonal baseline from last year, so look again once a forecast is out.' AS warning
FROM good_replies
WHERE service = 'archive' AND json_type(doc) = 'OBJECT'
