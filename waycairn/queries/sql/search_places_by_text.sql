-- uses: embed_place_documents
WITH scored AS (
    SELECT call_id, d.place, d.lat, d.lon, sum(q.weight * d.weight) AS score
    FROM vector_calls
    JOIN word_weights q ON digest = md5('search_query: ' || query_text)
    JOIN embed_place_documents d USING (slot)
    WHERE kind = 'search'
    GROUP BY ALL
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY round(score, 9) DESC, place, lat, lon)::INT AS ord,
    place, lat, lon, score
FROM scored
QUALIFY ord <= 5
