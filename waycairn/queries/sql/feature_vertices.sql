-- uses: located_features
SELECT feature_id, kind, name, tags, lat, lon FROM located_features
UNION ALL
SELECT feature_id, kind, name, tags, vertex.lat, vertex.lon FROM (SELECT *, unnest(outline) AS vertex FROM geo_features)
