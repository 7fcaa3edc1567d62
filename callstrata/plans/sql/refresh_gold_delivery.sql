-- Gold rebuilt from the feed and the new delivery together, beside the calls it had without the delivery.
WITH raw_calls AS (SELECT * FROM main.raw_calls UNION ALL BY NAME SELECT * FROM $delivered_calls)
SELECT refreshed.*, earlier.calls AS previous_calls
FROM ${gold_tower_hour} refreshed
LEFT JOIN $hourly_traffic earlier USING (tower_id, call_date, hour_of_day)
