-- uses: intake_fields, located_features
-- DuckDB lower-cases letter by letter, so the Greek final sigma is folded by hand.
WITH names AS (
    SELECT label, count(*) AS uses, replace(lower(@stripped(label)), 'ς', 'σ') AS folded
    FROM (SELECT unnest([departure_origin, activity_start, activity_end]) AS label FROM intake_fields)
    GROUP BY label
),
entries AS (
    SELECT *, nullif(replace(lower(@stripped(name)), 'ς', 'σ'), '') AS folded
    FROM located_features
    WHERE kind IN ('locality', 'municipality')
)
SELECT label, uses, feature_id, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon
FROM names LEFT JOIN entries USING (folded)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY importance DESC NULLS LAST, feature_id) = 1
