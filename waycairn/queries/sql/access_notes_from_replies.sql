-- uses: last_replies, map_element_tags, noted_tags
WITH usable AS (
    SELECT plan_id, reply_id FROM last_replies JOIN good_replies USING (plan_id, service, reply_id)
    WHERE service = 'map_access' AND json_type(doc) = 'OBJECT'
),
codes AS (
    SELECT reply_id, tag || '=' || tag_value AS code, min(ord * 2 + turn) AS seen
    FROM map_element_tags JOIN noted_tags ON if(tag = 'access', access, barrier) = tag_value
    GROUP BY ALL
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY seen)::INT AS ord,
    coalesce(code, if(reply_id IS NULL, 'unavailable', 'none_found')) AS code,
    if(seen IS NULL, 'uncertain', 'likely') AS certainty
FROM plan_requests LEFT JOIN usable USING (plan_id) LEFT JOIN codes USING (reply_id)
