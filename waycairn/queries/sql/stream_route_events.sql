-- uses: plan_events
SELECT unnest(CASE
        WHEN stage = 'request' THEN ['weather_agent', 'geo_access_agent', 'route_agent', 'heritage_agent']
        WHEN stage IN ('route', 'weather') THEN ['recommend_agent']
        WHEN stage IN ('recommend', 'access', 'culture') THEN ['dossier_agent']
        WHEN stage = 'hitl_decision' THEN ['governance_agent'] END) AS subscriber,
    *
FROM plan_events
