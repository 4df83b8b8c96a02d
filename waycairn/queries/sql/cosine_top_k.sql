-- uses: stored_points
WITH searches AS MATERIALIZED (
    SELECT * FROM vector_calls
    WHERE kind = 'search' AND len(vector) = 768 AND (list_max(vector) > 0 OR list_min(vector) < 0)
),
scored AS (
    SELECT q.call_id, p.point_id, p.place, p.lat, p.lon,
        list_cosine_similarity(q.vector::DOUBLE[], p.vector::DOUBLE[]) AS score
    FROM searches q, stored_points p
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY round(score, 9) DESC, point_id)::INT AS ord,
    point_id, place, lat, lon, score
FROM scored
QUALIFY ord <= 5
