-- uses: place_graph_merge
SELECT name AS place, target AS poi, count(*) OVER (PARTITION BY name) AS degree
FROM place_graph_merge
WHERE element = 'HAS_POI'
