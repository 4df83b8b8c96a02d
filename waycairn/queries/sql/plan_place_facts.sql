-- uses: cited_articles
WITH texts AS (
    SELECT plan_id, list(summary ORDER BY ord) FILTER (summary IS NOT NULL) AS summaries,
        string_agg(url, '; ' ORDER BY ord) AS urls
    FROM cited_articles
    GROUP BY plan_id
),
towns AS (
    SELECT plan_id, concat_ws(', ', nullif(tags['municipality'], ''), nullif(tags['county'], ''),
        nullif(tags['state'], ''), nullif(tags['country'], '')) AS context
    FROM plan_starts p JOIN located_features f ON kind = 'municipality' AND round(@km(p, f), 6) <= 25
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY round(@km(p, f), 6), feature_id) = 1
),
parts AS (
    SELECT *, coalesce(summaries[3], '') AS third, context || '. ' || third AS placed
    FROM plan_starts LEFT JOIN texts USING (plan_id) LEFT JOIN towns USING (plan_id)
)
SELECT plan_id, coalesce(context, '') AS admin_text, concat_ws(' ', summaries[1], summaries[2]) AS history,
    if(context <> '', @stripped(placed), third) AS landscape, coalesce(urls, '') AS citations
FROM parts
