-- uses: conditions_by_moment
SELECT plan_id, span AS hours, litres, span >= 3 AS needs_food FROM conditions_by_moment WHERE moment = 'submitted'
