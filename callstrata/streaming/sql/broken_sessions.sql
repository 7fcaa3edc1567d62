-- Sessions with a drop, by walking through each subscriber's calls one by one.
WITH walked AS (
    SELECT *, max(end_ts) OVER (PARTITION BY subscriber_id ORDER BY start_time, call_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM $silver_calls WHERE subscriber_id IS NOT NULL),
labelled AS (
    SELECT *, max(if(start_time <= latest_end + INTERVAL 600 SECOND, NULL, start_time))
                  OVER (PARTITION BY subscriber_id ORDER BY start_time) AS session_start
    FROM walked)
SELECT subscriber_id, session_start, max(end_ts) AS session_end, count(*) AS calls,
       count(*) FILTER (is_dropped = 1) AS drops, count(DISTINCT tower_id) AS towers
FROM labelled
GROUP BY ALL
HAVING drops > 0
