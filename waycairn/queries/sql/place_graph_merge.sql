-- uses: silver_history
WITH facts AS (SELECT *, source = 'wikipedia' AS is_poi FROM silver_history WHERE poi <> '')
SELECT 'Place' AS element, place AS name, '' AS target FROM place_responses
UNION SELECT if(is_poi, 'POI', 'Species'), poi, '' FROM facts
UNION SELECT if(is_poi, 'HAS_POI', 'OBSERVED'), place, poi FROM facts
