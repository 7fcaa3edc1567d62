-- Tower-hours over three binomial deviations above the tower's other hours.
WITH rated AS (SELECT * FROM $hourly_traffic WHERE dropped_calls IS NOT NULL),
towers AS (SELECT tower_id, sum(calls) AS all_calls, sum(dropped_calls) AS all_drops FROM rated GROUP BY ALL)
SELECT tower_id, call_date, hour_of_day, calls, dropped_calls,
       (all_drops - dropped_calls) / nullif(all_calls - calls, 0) AS baseline_rate,
       (dropped_calls - calls * baseline_rate) / nullif(sqrt(calls * baseline_rate * (1 - baseline_rate)), 0) AS z_score
FROM rated JOIN towers USING (tower_id)
WHERE dropped_calls >= 2 AND z_score > 3
