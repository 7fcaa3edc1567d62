-- Calls, drops and mean length per tower and start hour.
SELECT tower_id, start_time::DATE AS call_date, hour(start_time)::INTEGER AS hour_of_day,
       count(*) AS calls, sum(is_dropped)::BIGINT AS dropped_calls, sum(is_dropped) / count(*) AS drop_rate,
       avg(duration_int) AS avg_duration_seconds
FROM $silver_calls
GROUP BY ALL
