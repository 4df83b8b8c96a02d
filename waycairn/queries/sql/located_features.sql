-- The features that have both coordinates.
SELECT * FROM geo_features WHERE lat IS NOT NULL AND lon IS NOT NULL
