-- uses: plan_events
WITH awaited AS (
    SELECT plan_id, min(ts) AS requested_at, requested_at + INTERVAL 40 SECOND AS deadline,
        unnest(['access', 'culture', 'recommend', 'route', 'weather']) AS part
    FROM plan_events
    WHERE stage = 'request' AND plan_id <> 'unknown'
    GROUP BY plan_id
), parts AS (
    SELECT a.*, ts, @json(message) AS said
    FROM awaited a LEFT JOIN (SELECT * FROM plan_events WHERE json_type(@json(message)) = 'OBJECT') e
        ON e.plan_id = a.plan_id AND stage = part AND ts BETWEEN requested_at AND deadline
    QUALIFY row_number() OVER (PARTITION BY a.plan_id, part ORDER BY ts, message) = 1
), plans AS (
    SELECT plan_id, requested_at, if(count(ts) = 5, max(ts), max(deadline)) AS composed_at,
        any_value(said) FILTER (part = 'access') AS access, any_value(said) FILTER (part = 'culture') AS culture,
        any_value(said) FILTER (part = 'route') AS route, any_value(said) FILTER (part = 'weather') AS weather,
        any_value(said) FILTER (part = 'recommend') AS advice,
        coalesce(string_agg(part, '; ' ORDER BY part) FILTER (ts IS NULL), '') AS missing_parts
    FROM parts
    GROUP BY plan_id, requested_at
)
SELECT plan_id, requested_at, composed_at, @member(route, distance_km, U?BIGINT|DOUBLE)::DOUBLE AS distance_km,
    @member(route, source, VARCHAR) AS route_source, @member(weather, source, VARCHAR) AS weather_source,
    @member(weather, is_forecast, BOOLEAN)::BOOLEAN AS is_forecast,
    if(access IS NULL, 0, @member(access, count, U?BIGINT)::BIGINT) AS access_count,
    @member(culture, pois, U?BIGINT)::BIGINT AS pois, @member(culture, species, U?BIGINT)::BIGINT AS species,
    CASE WHEN route IS NULL OR weather IS NULL THEN 'skipped' WHEN advice IS NULL THEN 'not_produced' ELSE 'attached' END
        AS recommendation,
    if(recommendation = 'attached', @member(advice, flags, U?BIGINT)::BIGINT, 0) AS flags, missing_parts
FROM plans
