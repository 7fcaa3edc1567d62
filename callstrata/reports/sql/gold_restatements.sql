-- Tower-days with calls that arrived after 06:00 the next day.
WITH arrivals AS (SELECT *, start_time::DATE AS call_date, _ingested_at > call_date + INTERVAL 30 HOUR AS is_late
                  FROM $silver_calls)
SELECT tower_id, call_date,
       count(*) FILTER (NOT is_late) AS first_calls, count(*) FILTER (NOT is_late AND is_dropped = 1) AS first_drops,
       count(*) AS final_calls, count(*) FILTER (is_dropped = 1) AS final_drops,
       (20 * first_drops > first_calls) <> (20 * final_drops > final_calls) AS breach_changed
FROM arrivals
GROUP BY 1, 2
HAVING bool_or(is_late)
