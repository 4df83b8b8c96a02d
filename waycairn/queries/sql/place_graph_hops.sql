-- uses: linked_places, listed_places
WITH RECURSIVE reached(place, hops, origin) USING KEY (place) AS (
    SELECT DISTINCT place, 0, place FROM place_responses SEMI JOIN listed_places USING (place)
    UNION ALL
    SELECT other_place, min(hops) + 1, min(origin)
    FROM reached JOIN linked_places USING (place)
    WHERE other_place NOT IN (SELECT place FROM recurring.reached)
    GROUP BY other_place
)
SELECT place, hops, origin AS listed_place
FROM (SELECT DISTINCT place FROM place_responses) LEFT JOIN reached USING (place)
