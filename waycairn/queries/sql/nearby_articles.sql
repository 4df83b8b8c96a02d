-- uses: plan_starts, located_features
WITH near AS (
    SELECT plan_id, feature_id, name, @km(p, f) AS km FROM plan_starts p, located_features f
    WHERE kind = 'article' AND round(km, 6) <= 8
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY round(km, 6), feature_id)::INT AS ord,
    feature_id, name AS title, km AS distance_km
FROM near
QUALIFY ord <= 5
