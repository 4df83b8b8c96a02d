WITH sized AS (
    SELECT *, json_array_length(
        @json(payload), if(source = 'wikipedia_geosearch', '$.query.geosearch', '$.results')) AS size
    FROM place_responses
),
classed AS (
    SELECT *, CASE
        WHEN status = -1 THEN 'failed'
        WHEN status <> 200 THEN 'refused'
        WHEN json_type(@json(payload)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN coalesce(size, 0) = 0 THEN 'empty'
        ELSE 'usable' END AS outcome
    FROM sized
)
SELECT ingested_at, source, count(*) AS calls, count(DISTINCT place) AS places,
    count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'empty') AS no_results,
    count(*) FILTER (outcome = 'usable') AS usable, sum(if(outcome = 'usable', size, 0))::BIGINT AS results
FROM classed
GROUP BY ingested_at, source
