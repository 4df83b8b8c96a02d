-- The tag values that give an access note, and which of an element's two comes first.
SELECT 1 AS turn, 'access' AS tag, unnest(['private', 'no', 'permit']) AS tag_value
UNION ALL
SELECT 2, 'barrier', unnest(['gate', 'lift_gate', 'bollard'])
