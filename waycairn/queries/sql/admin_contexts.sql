-- uses: good_replies
WITH parts AS (
    SELECT reply_id, position, json_extract_string(doc, '$.address.' || part) AS words
    FROM good_replies, unnest(json_keys(doc, '$.address')) WITH ORDINALITY p(part, position)
    WHERE part IN ('municipality', 'county', 'state', 'country')
)
SELECT reply_id, plan_id, coalesce(string_agg(nullif(words, ''), ', ' ORDER BY position), '') AS admin_text
FROM service_replies LEFT JOIN parts USING (reply_id)
WHERE service = 'reverse_admin'
GROUP BY reply_id, plan_id
