-- Stretches at or above capacity, from each crossing of the step curve upwards to the next one downwards.
WITH steps AS (
    SELECT *, in_progress >= capacity_channels AS is_full, in_progress - delta >= capacity_channels AS was_full
    FROM $concurrency_timeline JOIN $silver_towers USING (tower_id)
    WHERE capacity_channels > 0),
episodes AS (
    SELECT tower_id, event_ts AS episode_start,
           lead(event_ts) OVER (PARTITION BY tower_id ORDER BY event_ts) AS episode_end
    FROM steps WHERE is_full <> was_full
    QUALIFY is_full),
peaks AS (
    SELECT e.tower_id, episode_start, max(in_progress) AS peak_calls
    FROM steps s ASOF JOIN episodes e ON s.tower_id = e.tower_id AND s.event_ts >= e.episode_start
    GROUP BY ALL),
started AS (
    SELECT e.tower_id, episode_start, episode_end, count(*) AS calls_started, count(*) FILTER (is_dropped = 1) AS drops
    FROM $silver_calls c ASOF JOIN episodes e ON c.tower_id = e.tower_id AND c.start_time >= e.episode_start
    WHERE c.start_time < e.episode_end
    GROUP BY ALL)
SELECT tower_id, episode_start, episode_end, date_diff('second', episode_start, episode_end) AS seconds, peak_calls,
       calls_started, drops
FROM started JOIN peaks USING (tower_id, episode_start)
