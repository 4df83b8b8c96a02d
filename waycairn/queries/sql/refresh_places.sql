-- uses: listed_places, demand_places
WITH demanded AS (
    SELECT place, first(lat ORDER BY ts, event_id) AS lat, first(lon ORDER BY ts, event_id) AS lon, count(*) AS events
    FROM demand_places
    GROUP BY place
)
SELECT place, coalesce(l.lat, d.lat) AS lat, coalesce(l.lon, d.lon) AS lon,
    if(l.lat IS NULL, 'demand', 'listed') AS origin, coalesce(events, 0) AS demand_events
FROM listed_places l FULL JOIN demanded d USING (place)
