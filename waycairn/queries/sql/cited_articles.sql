-- uses: nearby_articles
SELECT plan_id, ord, nullif(tags['extract'], '') AS summary, nullif(tags['url'], '') AS url
FROM nearby_articles JOIN geo_features USING (feature_id)
WHERE title <> ''
