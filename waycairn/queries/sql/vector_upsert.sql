-- uses: stored_points
SELECT point_id, call_id, place, lat, lon, refreshed_at, len(vector)::INT AS vector_dim FROM stored_points
