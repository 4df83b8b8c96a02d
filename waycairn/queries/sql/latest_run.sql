-- The time of the last captured run.
SELECT max(ingested_at) AS run_ts FROM place_responses
