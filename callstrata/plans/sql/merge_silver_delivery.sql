-- Silver rebuilt from the feed and the new delivery together.
WITH raw_calls AS (SELECT * FROM main.raw_calls UNION ALL BY NAME SELECT * FROM $delivered_calls)
SELECT * FROM ${silver_calls}
