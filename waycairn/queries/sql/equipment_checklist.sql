-- uses: conditions_by_moment
WITH plans AS (SELECT * FROM conditions_by_moment WHERE moment = 'submitted'),
entries AS (
    SELECT plan_id, if(section = 'personal', 1, 3) AS turn, ord AS nth, section, text_key
    FROM plans JOIN (SELECT text_key, unnest(kit_slots, recursive := true) FROM phrases) USING (activity_type)
    UNION ALL
    SELECT plan_id, turn, nth, section, text_key
    FROM plans, LATERAL (VALUES
        (2, 1, 'personal', 'extra_sun', temp_max_c >= 30),
        (2, 2, 'personal', 'extra_warm', temp_min_c <= 3),
        (2, 3, 'personal', 'extra_waterproof', rain_prob_pct >= 50),
        (2, 4, 'personal', 'extra_headtorch', activity_type IN ('hiking', 'trail_running') AND end_time >= 19 * 3600),
        (4, 1, 'nutrition_hydration', 'water', true),
        (4, 2, 'nutrition_hydration', 'food', span >= 3)) extras(turn, nth, section, text_key, needed)
    WHERE needed
),
worded AS (
    SELECT *, coalesce(nullif(texts[lang], ''), nullif(texts['en'], ''), text_key) AS wording
    FROM entries JOIN plans USING (plan_id) LEFT JOIN phrases USING (text_key)
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY turn, nth)::INT AS ord, section, text_key,
    if(text_key = 'water', replace(wording, '{n}', printf('%.1f', litres)), wording) AS item
FROM worded
