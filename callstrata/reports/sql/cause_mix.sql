-- Outcomes by date, technology and direction.
SELECT start_time::DATE AS call_date, technology, direction, count(*) AS calls,
       count(*) FILTER (end_cause_clean = 'NORMAL') AS normal, count(*) FILTER (is_dropped = 1) AS dropped,
       count(*) FILTER (end_cause_clean = 'BUSY') AS busy, count(*) FILTER (end_cause_clean = 'NO_ANSWER') AS no_answer,
       calls - count(end_cause_clean) AS no_cause,
       calls - normal - dropped - busy - no_answer - no_cause AS other_cause,
       100 * dropped / calls AS drop_rate_pct
FROM $silver_calls
GROUP BY 1, 2, 3
