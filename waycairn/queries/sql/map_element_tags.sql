-- uses: good_replies
SELECT reply_id, plan_id, service, ord::INT AS ord, element ->> '$.tags.access' AS access,
    element ->> '$.tags.barrier' AS barrier, element ->> '$.tags.name' AS name,
    coalesce(len(json_keys(element, '$.tags')), 0)::INT AS tag_count
FROM good_replies, unnest(doc -> '$.elements[*]') WITH ORDINALITY e(element, ord)
WHERE service IN ('map_access', 'map_areas')
