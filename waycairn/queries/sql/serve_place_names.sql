-- uses: geocode_names
-- DuckDB counts edits in bytes, so the letters of each pair are first numbered.
WITH typed AS (SELECT label, uses, @folded(label) AS typed FROM geocode_names),
entries AS (
    SELECT feature_id, lat, lon, importance, @folded(name) AS spelling
    FROM geo_features
    WHERE kind IN ('locality', 'municipality') AND lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
    SELECT *, list_distinct(split(typed || spelling, '')) AS letters
    FROM typed JOIN entries ON abs(length(typed) - length(spelling)) <= 2
    WHERE typed <> '' AND spelling <> ''
),
measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN split(typed, '')], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN split(spelling, '')], ''))::INT AS edits
    FROM pairs
),
best AS (
    SELECT label, feature_id, edits, lat, lon
    FROM measured
    WHERE edits <= least(length(typed) // 3, 2)
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY edits, importance DESC NULLS LAST, feature_id) = 1
)
SELECT label, uses, feature_id, edits, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon
FROM typed LEFT JOIN best USING (label)
