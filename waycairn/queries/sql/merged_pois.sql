-- uses: nearby_articles, heritage_sites, protected_areas
WITH entries AS (
    SELECT * FROM (
        SELECT plan_id, 1 AS turn, ord AS nth, title AS name, 'article' AS origin FROM nearby_articles WHERE title <> ''
        UNION ALL
        SELECT plan_id, 2, ord, name, 'heritage' FROM heritage_sites
        UNION ALL
        SELECT plan_id, 3, ord, name, 'area' FROM protected_areas)
    QUALIFY turn = min(turn) OVER (PARTITION BY plan_id, name)
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY turn, nth)::INT AS ord, name, origin FROM entries
