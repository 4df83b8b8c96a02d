-- uses: listed_places
WITH near AS (
    SELECT place, observed_on, taxon_id
    FROM listed_places p JOIN sightings s ON s.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1
    WHERE s.lon IS NOT NULL AND round(@km(p, s), 6) <= 10
)
SELECT place, max(observed_on) AS last_seen, count(DISTINCT taxon_id) AS taxa
FROM listed_places LEFT JOIN near USING (place)
GROUP BY place
