WITH unfenced AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(
        @stripped(reply), '^```json', ''), '^```', ''), '```$', '') AS rest, @stripped(rest) AS bare
    FROM intake_forms
),
documents AS (SELECT form_id, if(intake_mode = 'template', to_json(form), @json(bare)) AS doc FROM unfenced),
fields AS (
    SELECT *, [if(json_type(doc, '$.' || f) = 'VARCHAR', json_extract_string(doc, '$.' || f), '') FOR f IN [
        'activity_type', 'departure_origin', 'activity_start', 'activity_end', 'activity_date', 'start_time',
        'end_time', 'other_characteristics']] AS v
    FROM documents
)
SELECT form_id, coalesce(json_type(doc) = 'OBJECT', false) AS parsed, v[1] AS activity_type,
    v[2] AS departure_origin, v[3] AS activity_start, v[4] AS activity_end, v[5] AS activity_date,
    v[6] AS start_time, v[7] AS end_time, v[8] AS other_characteristics
FROM fields
