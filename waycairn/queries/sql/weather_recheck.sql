-- uses: flags_by_moment
WITH changed AS (
    SELECT * FROM flags_by_moment WHERE moment <> 'replayed' QUALIFY count(*) OVER (PARTITION BY plan_id, code) = 1
)
SELECT plan_id, a.weather_source AS old_source, z.weather_source AS new_source,
    coalesce(string_agg(code, '; ' ORDER BY rule_no) FILTER (c.moment = 'on the day'), '') AS raised,
    coalesce(string_agg(code, '; ' ORDER BY rule_no) FILTER (c.moment = 'submitted'), '') AS cleared,
    count(*) FILTER (c.moment = 'on the day' AND level = 'warning') > 0 AS new_warning
FROM weather_by_moment a JOIN weather_by_moment z USING (plan_id) LEFT JOIN changed c USING (plan_id)
WHERE a.moment = 'submitted' AND a.weather_source IN ('archive', 'none') AND a.ahead >= 0
    AND z.moment = 'on the day' AND z.weather_source <> 'none'
GROUP BY plan_id, old_source, new_source
