-- uses: plan_starts, located_features
WITH near AS (
    SELECT plan_id, name, min(@km(p, f)) AS km FROM plan_starts p, located_features f
    WHERE kind = 'heritage' AND name <> '' AND round(@km(p, f), 6) <= 8 AND tags['type'] IN (
        'Q839954', 'Q747074', 'Q23442', 'Q1194038', 'Q5588651', 'Q4022', 'Q179049', 'Q11292', 'Q3947')
    GROUP BY plan_id, name
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY round(km, 6), name)::INT AS ord,
    name, km AS distance_km
FROM near
QUALIFY ord <= 10
