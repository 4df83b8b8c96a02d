-- uses: gold_documents
-- The default encoding of every document and search text.
WITH texts AS (
    SELECT 'search_document: ' || doc_text AS words FROM gold_documents
    UNION
    SELECT 'search_query: ' || query_text FROM vector_calls WHERE kind = 'search' AND query_text <> ''
),
tokens AS (
    SELECT md5(words) AS digest, unnest(regexp_extract_all(@lowered(words), '[\pL\pN]+')) AS token
    FROM texts
),
counts AS (SELECT digest, (('0x' || md5(token)[:8])::BIGINT % 768)::INT AS slot, count(*) AS n FROM tokens GROUP BY ALL)
SELECT digest, slot, n / sqrt(sum(n * n) OVER (PARTITION BY digest)) AS weight FROM counts
