-- The maintained list of places.
SELECT name AS place, lat, lon
FROM geo_features
WHERE listed AND name <> '' AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY feature_id) = 1
