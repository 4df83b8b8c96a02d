-- uses: listed_places, located_features
SELECT place, feature_id, kind, @km(p, f) AS distance_km
FROM listed_places p, located_features f
WHERE round(distance_km, 6) <= 8
