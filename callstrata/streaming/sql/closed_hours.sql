-- Each tower-hour's counts as of its close, and its late calls.
WITH arrivals AS (
    SELECT *, date_trunc('hour', start_time) AS hour_start, _ingested_at > hour_start + INTERVAL 4 HOUR AS is_late
    FROM $silver_calls)
SELECT tower_id, hour_start, count(*) FILTER (NOT is_late) AS calls,
       count(*) FILTER (NOT is_late AND is_dropped = 1) AS drops, count(*) FILTER (is_late) AS late_calls
FROM arrivals
GROUP BY ALL
