-- uses: good_replies
SELECT reply_id, r.plan_id,
    coalesce([part FOR part IN json_extract_string(doc, [
        '$.name', '$.address.tourism', '$.address.leisure', '$.address.natural', '$.address.road',
        '$.address.hamlet', '$.address.village', '$.address.town', '$.address.city']) IF part <> ''][1], '') AS label
FROM service_replies r LEFT JOIN good_replies USING (reply_id)
WHERE r.service = 'reverse_local'
