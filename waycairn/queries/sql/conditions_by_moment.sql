-- uses: weather_by_moment, replayed_weather
SELECT *, coalesce(temp_max_c, 18) AS high, coalesce(temp_min_c, 10) AS low, coalesce(wind_kmh, 0) AS wind,
    coalesce(rain_prob_pct, 0) AS rain, if(end_time > start_time, (end_time - start_time) / 3600, 1) AS span,
    span / 2 + if(high >= 28, 3e-1, 0) AS thirst, @rounded(thirst, 1) AS litres
FROM (SELECT * FROM weather_by_moment UNION ALL BY NAME SELECT * FROM replayed_weather)
JOIN plan_requests USING (plan_id)
