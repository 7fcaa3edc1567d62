-- Each call once for every clock hour in which it starts or is in progress.
SELECT *, hour_start::DATE AS call_date, hour(hour_start)::INTEGER AS hour_of_day
FROM (SELECT tower_id, start_time, end_ts,
             unnest(generate_series(date_trunc('hour', start_time), end_ts, INTERVAL 1 HOUR)) AS hour_start
      FROM $silver_calls)
WHERE hour_start < end_ts OR hour_start = start_time
