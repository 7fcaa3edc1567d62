-- Each tower's daily figures.
SELECT tower_id, start_time::DATE AS call_date, count(*) AS calls, sum(is_dropped)::BIGINT AS drops,
       drops / calls AS drop_rate, coalesce(20 * drops > calls, false) AS above_5_pct
FROM $silver_calls
GROUP BY 1, 2
