-- uses: good_replies
SELECT reply_id, plan_id, nullif(doc ->> 'extract', '') AS extract_text,
    nullif(doc ->> '$.content_urls.desktop.page', '') AS url, nullif(doc ->> 'description', '') AS description
FROM good_replies
WHERE service = 'article_summary' AND json_type(doc) = 'OBJECT'
