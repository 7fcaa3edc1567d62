-- Every tower at every hour of the period.
WITH hours AS (
    SELECT unnest(range(min(call_date)::TIMESTAMP, max(call_date) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS instant
    FROM $gold_tower_hour),
grid AS (SELECT tower_id, instant::DATE AS call_date, hour(instant)::INTEGER AS hour_of_day FROM raw_towers, hours)
SELECT grid.*, coalesce(g.calls, 0) AS calls, if(g.calls IS NULL, 0, g.dropped_calls) AS dropped_calls,
       coalesce(g.peak_concurrent, 0) AS peak_concurrent
FROM grid
LEFT JOIN $gold_tower_hour g USING (tower_id, call_date, hour_of_day)
