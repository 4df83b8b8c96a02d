-- uses: equipment_checklist, risk_flags
WITH shown AS (
    SELECT plan_id, text_key FROM equipment_checklist
    UNION SELECT plan_id, 'risk_' || code FROM risk_flags
    UNION SELECT plan_id, activity_type FROM plan_requests
)
SELECT lang, text_key, CASE WHEN texts['en'] <> '' THEN 'en' END AS lang_used, count(*) AS plans
FROM shown JOIN plan_requests USING (plan_id) LEFT JOIN phrases USING (text_key)
WHERE coalesce(texts[lang], '') = ''
GROUP BY ALL
