-- uses: plan_starts, feature_vertices, noted_tags
WITH nearest AS (
    SELECT plan_id, any_value(tags) AS tags,
        row_number() OVER (PARTITION BY plan_id ORDER BY min(round(@km(p, f), 6)), feature_id) AS nth
    FROM plan_starts p, feature_vertices f
    WHERE round(@km(p, f), 6) <= 1.5
        AND (kind IN ('node', 'way') AND tags['access'] IS NOT NULL OR kind = 'node' AND tags['barrier'] IS NOT NULL)
    GROUP BY plan_id, feature_id
),
codes AS (
    SELECT plan_id, tag || '=' || tag_value AS code, min(nth * 2 + turn) AS seen
    FROM nearest JOIN noted_tags ON tags[tag] = tag_value
    WHERE nth <= 30
    GROUP BY ALL
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY seen)::INT AS ord,
    coalesce(code, 'none_found') AS code, if(seen IS NULL, 'uncertain', 'likely') AS certainty
FROM plan_starts LEFT JOIN codes USING (plan_id)
