-- uses: stored_points
SELECT p.point_id, p.place, p.point_id = k.point_id AS kept, k.point_id AS kept_id,
    if(kept, 1, list_cosine_similarity(p.vector::DOUBLE[], k.vector::DOUBLE[])) AS similarity
FROM stored_points p
JOIN stored_points k ON p.point_id = k.point_id OR (p.place = k.place AND p.lat = k.lat AND p.lon = k.lon)
QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY k.refreshed_at DESC, k.call_id DESC) = 1
