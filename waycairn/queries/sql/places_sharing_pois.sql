-- uses: linked_places
SELECT place, row_number() OVER (PARTITION BY place ORDER BY jaccard DESC, shared DESC, other_place)::INT AS ord,
    other_place, shared, jaccard
FROM linked_places
QUALIFY ord <= 5
