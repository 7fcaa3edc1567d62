-- Each tower's rate per hour of day and overall.
WITH hours AS (
    SELECT tower_id, hour(start_time)::INTEGER AS hour_of_day, count(*) AS calls, sum(is_dropped)::BIGINT AS drops
    FROM $silver_calls GROUP BY ALL),
towers AS (
    SELECT tower_id, ((20000 * sum(is_dropped) + count(*)) // (2 * count(*))) / 100 AS tower_pct
    FROM $silver_calls GROUP BY ALL)
SELECT hours.*, ((20000 * drops + calls) // (2 * calls)) / 100 AS hour_pct, tower_pct
FROM hours JOIN towers USING (tower_id)
