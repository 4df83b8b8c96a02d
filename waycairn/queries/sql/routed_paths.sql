-- uses: good_replies
WITH paths AS (
    SELECT *, doc -> '$.features[0]' AS path,
        coalesce((path ->> '$.properties.summary.distance')::DOUBLE, 0) / 1000 AS km,
        coalesce((path ->> '$.properties.ascent')::DOUBLE, 0) AS up,
        coalesce((path ->> '$.properties.descent')::DOUBLE, 0) AS down
    FROM good_replies
    WHERE service = 'route'
)
SELECT reply_id, plan_id, @rounded(km, 2) AS distance_km, @rounded(up, 0) AS ascent_m, @rounded(down, 0) AS descent_m,
    json_array_length(path, '$.geometry.coordinates')::BIGINT AS point_count
FROM paths
WHERE json_type(path, '$.properties.summary') = 'OBJECT' AND json_type(path, '$.geometry.coordinates') = 'ARRAY'
