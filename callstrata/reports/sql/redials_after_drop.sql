-- Redials per tower, by joining each drop with its subscriber's other calls.
WITH waits AS (
    SELECT d.call_id, d.tower_id, min(date_diff('second', d.end_ts, o.start_time)) AS wait
    FROM (FROM $silver_calls WHERE is_dropped = 1 AND subscriber_id IS NOT NULL) d
    LEFT JOIN $silver_calls o
      ON o.subscriber_id = d.subscriber_id AND o.call_id IS DISTINCT FROM d.call_id
     AND o.start_time >= d.end_ts AND o.start_time <= d.end_ts + INTERVAL 120 SECOND
    GROUP BY ALL)
SELECT tower_id, count(*) AS drops, count(wait) AS redialled, 100 * count(wait) / count(*) AS redial_pct,
       avg(wait) AS avg_wait_seconds
FROM waits
GROUP BY tower_id
