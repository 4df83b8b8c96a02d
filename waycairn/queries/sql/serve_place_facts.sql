-- uses: silver_history
WITH runs AS (SELECT DISTINCT ingested_at AS run_ts FROM place_responses),
documents AS (
    SELECT run_ts, place, lat, lon, place || ': ' || string_agg(DISTINCT poi, ', ' ORDER BY poi) AS doc_text,
        string_agg(DISTINCT poi, '; ' ORDER BY poi) AS pois
    FROM runs JOIN silver_history ON ingested_at <= run_ts
    GROUP BY run_ts, place, lat, lon
),
searches AS (
    SELECT call_id, query_text, max(run_ts) AS run_ts
    FROM vector_calls JOIN runs ON epoch_us(run_ts::TIMESTAMP) <= epoch_us(refreshed_at)
    WHERE kind = 'search' AND query_text <> ''
    GROUP BY ALL
),
texts AS (
    SELECT run_ts, place, lat, lon, 'search_document: ' || doc_text AS words FROM documents
    UNION ALL BY NAME
    SELECT run_ts, call_id, 'search_query: ' || query_text AS words FROM searches
),
tokens AS (SELECT * EXCLUDE (words), unnest(regexp_extract_all(@lowered(words), '[\pL\pN]+')) AS token FROM texts),
counts AS (
    SELECT run_ts, call_id, place, lat, lon, ('0x' || md5(token)[:8])::BIGINT % 768 AS slot, count(*) AS n
    FROM tokens
    GROUP BY ALL
),
weights AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY run_ts, call_id, place, lat, lon)) AS weight FROM counts
),
scored AS (
    SELECT q.call_id, run_ts, d.place, d.lat, d.lon, sum(q.weight * d.weight) AS score
    FROM weights q JOIN weights d USING (run_ts, slot)
    WHERE q.call_id IS NOT NULL AND d.call_id IS NULL
    GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY round(score, 9) DESC, place, lat, lon)::INT AS ord
    FROM scored
    QUALIFY ord <= 5
)
SELECT call_id, ord, score, place, lat, lon, doc_text, pois, run_ts
FROM best JOIN documents USING (run_ts, place, lat, lon)
