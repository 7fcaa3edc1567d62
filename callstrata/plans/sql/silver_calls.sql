-- Valid calls.
SELECT call_id, subscriber_id, tower_id, start_time, start_time + to_seconds(duration_int) AS end_ts, duration_int,
       upper(trim(end_cause, ' ')) AS end_cause_clean, direction, technology,
       (end_cause_clean = 'DROPPED')::INTEGER AS is_dropped, _source_file, _ingested_at, _row_hash
FROM $assessed_records
WHERE is_valid
