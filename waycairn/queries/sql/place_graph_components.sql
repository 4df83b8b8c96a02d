-- uses: linked_places
WITH RECURSIVE reached(place, origin) AS (
    SELECT DISTINCT place, place FROM place_responses
    UNION
    SELECT other_place, origin FROM reached JOIN linked_places USING (place) WHERE origin < other_place
),
members AS (SELECT place, min(origin) AS area FROM reached GROUP BY place),
areas AS (
    SELECT area, count(DISTINCT place) AS area_places, count(DISTINCT poi) AS area_pois
    FROM members LEFT JOIN poi_links USING (place)
    GROUP BY area
)
SELECT place, area, area_places, area_pois FROM members JOIN areas USING (area)
