-- uses: good_replies
WITH days AS (SELECT *, doc -> '$[0].prediccion.dia[0]' AS today FROM good_replies WHERE service = 'national')
SELECT reply_id, plan_id,
    (today ->> '$.temperatura.minima')::DOUBLE AS temp_min_c,
    (today ->> '$.temperatura.maxima')::DOUBLE AS temp_max_c,
    nullif(list_max([coalesce((w ->> 'velocidad')::DOUBLE, 0) FOR w IN json_extract(today, '$.viento[*]')]), 0)
        AS wind_kmh,
    (today ->> '$.probPrecipitacion[0].value')::DOUBLE AS rain_prob_pct,
    coalesce(list_max((today ->> '$.probNieve[*].value')::DOUBLE[]) > 0, false) AS snow,
    true AS is_forecast
FROM days
WHERE json_type(today) = 'OBJECT' AND (today ->> 'probPrecipitacion') IS DISTINCT FROM '[]'
