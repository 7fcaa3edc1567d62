-- Each tower-hour's carried calls and true peak: the highest step within it, or the load with which it opens.
WITH hours AS (
    SELECT tower_id, call_date, hour_of_day, hour_start, count(*) FILTER (start_time < hour_start) AS carried_in,
           count(*) FILTER (start_time <= hour_start AND end_ts > hour_start) AS opening
    FROM $call_hours GROUP BY ALL),
steps AS (
    SELECT tower_id, date_trunc('hour', event_ts) AS hour_start, max(in_progress) AS highest
    FROM $concurrency_timeline GROUP BY ALL)
SELECT tower_id, call_date, hour_of_day, carried_in, greatest(opening, highest) AS true_peak, peak_concurrent
FROM hours
LEFT JOIN steps USING (tower_id, hour_start)
LEFT JOIN $peak_concurrency USING (tower_id, call_date, hour_of_day)
