-- Call time per tower and clock hour.
SELECT tower_id, call_date, hour_of_day,
       sum(date_diff('second', greatest(start_time, hour_start), least(end_ts, hour_start + INTERVAL 1 HOUR)))::BIGINT
           AS busy_seconds,
       busy_seconds / 3600 AS erlangs, CASE WHEN capacity_channels > 0 THEN erlangs / capacity_channels END AS occupancy
FROM $call_hours JOIN $silver_towers USING (tower_id)
GROUP BY tower_id, call_date, hour_of_day, capacity_channels
HAVING busy_seconds > 0
