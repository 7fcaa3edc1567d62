-- The drop percent by capacity and load, counting for each call the others around it.
WITH loads AS (
    SELECT c.call_id, c.tower_id, c.is_dropped,
           count(*) FILTER (o.start_time < c.start_time AND o.end_ts > c.start_time) AS load_at_start
    FROM $silver_calls c
    JOIN $call_hours o ON o.tower_id = c.tower_id AND o.hour_start = date_trunc('hour', c.start_time)
    GROUP BY ALL)
SELECT capacity_channels, load_at_start, count(*) AS calls, count(*) FILTER (is_dropped = 1) AS drops,
       100 * drops / calls AS drop_rate_pct
FROM loads JOIN $silver_towers USING (tower_id)
GROUP BY 1, 2
