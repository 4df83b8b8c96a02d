-- uses: good_replies
SELECT reply_id, plan_id, ord::INT AS ord, binding ->> '$.itemLabel.value' AS label
FROM good_replies, unnest(doc -> '$.results.bindings[*]') WITH ORDINALITY b(binding, ord)
WHERE service = 'heritage' AND label IS NOT NULL
