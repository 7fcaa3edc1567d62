-- Runs of six or more empty hours, read off the dense grid.
WITH hours AS (
    SELECT tower_id, calls, call_date + to_hours(hour_of_day) AS instant,
           avg(calls) OVER (PARTITION BY tower_id, hour_of_day) AS usual,
           sum(calls) OVER (PARTITION BY tower_id ORDER BY call_date, hour_of_day) AS calls_so_far
    FROM $tower_hour_grid)
SELECT tower_id, min(instant) AS silent_from, max(instant) + INTERVAL 1 HOUR AS silent_until, count(*) AS hours,
       sum(usual) AS expected_calls
FROM hours
WHERE calls = 0
GROUP BY tower_id, calls_so_far
HAVING count(*) >= 6
