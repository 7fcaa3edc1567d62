-- Sliding hours with at least three drops and more than 5%.
SELECT tower_id, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(back) AS span_start, count(*) AS calls,
       count(*) FILTER (is_dropped = 1) AS drops, drops / calls AS drop_rate
FROM $silver_calls, range(0, 60, 15) AS r(back)
GROUP BY 1, 2
HAVING drops >= 3 AND 20 * drops > calls
