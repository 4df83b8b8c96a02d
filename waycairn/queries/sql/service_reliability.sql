-- uses: good_replies, last_replies, national_panels, routed_paths, travel_legs
WITH accepted AS (
    SELECT reply_id FROM national_panels
    UNION ALL SELECT reply_id FROM routed_paths
    UNION ALL SELECT reply_id FROM travel_legs
    UNION ALL SELECT reply_id FROM good_replies
    WHERE (service = 'heritage' AND json_type(doc, '$.results.bindings') = 'ARRAY')
        OR (json_type(doc) = 'OBJECT' AND service IN (
            'forecast', 'archive', 'article_summary', 'map_access', 'map_areas', 'reverse_local', 'reverse_admin'))
),
calls AS (
    SELECT *, reply_id IN (FROM accepted) AS usable, reply_id IN (SELECT reply_id FROM last_replies) AS is_last
    FROM service_replies
),
judged AS (SELECT *, bool_and(usable) OVER (PARTITION BY plan_id, service) AS always_usable FROM calls)
SELECT service, count(*) AS calls,
    count(*) FILTER (status <> 200) AS failed,
    count(*) FILTER (status = 200 AND NOT usable) AS unusable,
    count(DISTINCT plan_id) AS plans,
    count(*) FILTER (is_last AND usable AND NOT always_usable) AS rescued,
    count(*) FILTER (is_last AND NOT usable) AS left_without
FROM judged GROUP BY service
