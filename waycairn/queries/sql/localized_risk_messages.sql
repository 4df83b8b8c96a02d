-- uses: risk_flags
WITH worded AS (
    SELECT *, CASE WHEN texts[lang] <> '' THEN lang WHEN texts['en'] <> '' THEN 'en' END AS lang_used,
        coalesce(texts[lang_used], 'risk_' || code) AS wording
    FROM risk_flags JOIN plan_requests USING (plan_id) LEFT JOIN phrases ON text_key = 'risk_' || code
)
SELECT plan_id, rule_no, level, lang_used,
    if(measure IS NULL, wording, regexp_replace(wording, '\{[tpw]\}', printf('%.0f', measure), 'g')) AS message
FROM worded
