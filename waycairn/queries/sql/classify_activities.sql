SELECT plan_id, activity_type,
    CASE WHEN activity_type LIKE 'cycling%' THEN 'cycling' WHEN activity_type IN ('hiking', 'trail_running') THEN 'foot'
        WHEN activity_type IN ('tennis', 'padel') THEN 'racket' ELSE 'none' END AS family,
    CASE activity_type WHEN 'cycling_road' THEN 'cycling-road' WHEN 'cycling_gravel' THEN 'cycling-regular'
        WHEN 'cycling_mtb' THEN 'cycling-mountain' WHEN 'cultural' THEN 'foot-walking'
        ELSE 'foot-hiking' END AS profile,
    coalesce(nullif(texts[lang], ''), nullif(texts['en'], ''), activity_type) AS label
FROM plan_requests LEFT JOIN phrases ON text_key = activity_type
