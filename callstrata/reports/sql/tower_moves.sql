-- Moves between towers, by one window over each subscriber.
WITH steps AS (
    SELECT subscriber_id, lag(tower_id) OVER life AS from_tower, tower_id AS to_tower,
           lag(is_dropped) OVER life AS was_dropped
    FROM $silver_calls
    WHERE subscriber_id IS NOT NULL
    WINDOW life AS (PARTITION BY subscriber_id ORDER BY start_time, call_id NULLS FIRST))
SELECT from_tower, to_tower, count(*) AS moves, count(DISTINCT subscriber_id) AS subscribers,
       count(*) FILTER (was_dropped = 1) AS moves_after_drop
FROM steps
WHERE from_tower <> to_tower
GROUP BY ALL
