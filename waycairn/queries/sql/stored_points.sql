-- The newest valid upsert of each id.
SELECT * FROM vector_calls
WHERE kind = 'upsert' AND point_id IS NOT NULL AND len(vector) = 768 AND (list_max(vector) > 0 OR list_min(vector) < 0)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY refreshed_at DESC, call_id DESC) = 1
