-- uses: occurrences_in_box, top_observations
WITH a AS (
    SELECT plan_id, name, 'gbif' AS source, row_number() OVER (PARTITION BY plan_id ORDER BY min(ord)) AS nth
    FROM occurrences_in_box WHERE name IS NOT NULL GROUP BY plan_id, name QUALIFY nth <= 12
),
b AS (
    SELECT plan_id, name, 'inaturalist' AS source, row_number() OVER (PARTITION BY plan_id ORDER BY min(ord)) AS nth
    FROM top_observations WHERE name IS NOT NULL GROUP BY plan_id, name QUALIFY nth <= 10
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY source, nth)::INT AS ord, name, source
FROM (SELECT * FROM a UNION ALL SELECT * FROM b ANTI JOIN a USING (plan_id, name))
QUALIFY ord <= 15
