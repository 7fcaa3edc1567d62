-- Calls and drops on both sides of each change between positive capacities, at the tower and at all others.
WITH starts AS (
    SELECT * FROM $tower_history
    QUALIFY version = 1
         OR capacity_channels IS DISTINCT FROM lag(capacity_channels) OVER (PARTITION BY tower_id ORDER BY version)),
changes AS (
    SELECT tower_id, valid_from AS changed_at, lag(capacity_channels) OVER life AS old_capacity,
           capacity_channels AS new_capacity, coalesce(lag(valid_from) OVER life, '-infinity') AS since,
           coalesce(lead(valid_from) OVER life, 'infinity') AS until
    FROM starts
    WINDOW life AS (PARTITION BY tower_id ORDER BY version)
    QUALIFY old_capacity > 0 AND new_capacity > 0),
paired AS (
    SELECT k.*, c.tower_id = k.tower_id AS own, start_time < changed_at AS early, coalesce(is_dropped, 0) AS dropped
    FROM changes k
    LEFT JOIN $silver_calls c ON start_time >= since AND start_time < until)
SELECT tower_id, changed_at, old_capacity, new_capacity,
       count(*) FILTER (own AND early) AS calls_before, count(*) FILTER (own AND early AND dropped = 1) AS drops_before,
       count(*) FILTER (own AND NOT early) AS calls_after,
       count(*) FILTER (own AND NOT early AND dropped = 1) AS drops_after,
       avg(dropped) FILTER (own AND NOT early) - avg(dropped) FILTER (own AND early) AS rate_change,
       avg(dropped) FILTER (NOT own AND NOT early) - avg(dropped) FILTER (NOT own AND early) AS others_rate_change
FROM paired
GROUP BY ALL
