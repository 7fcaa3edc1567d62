-- The peak of each tower-hour by brute force: at each start, count the calls of that hour in progress.
WITH starts AS (SELECT DISTINCT tower_id, start_time AS instant FROM $silver_calls),
loads AS (
    SELECT s.tower_id, s.instant, count(*) FILTER (c.start_time <= s.instant AND s.instant < c.end_ts) AS in_progress
    FROM starts s
    JOIN $silver_calls c ON c.tower_id = s.tower_id AND date_trunc('hour', c.start_time) = date_trunc('hour', s.instant)
    GROUP BY ALL)
SELECT tower_id, instant::DATE AS call_date, hour(instant)::INTEGER AS hour_of_day, max(in_progress) AS peak_concurrent
FROM loads
GROUP BY ALL
