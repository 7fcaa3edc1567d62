-- The call feed with its lineage and row hash.
SELECT call_id, subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction, technology,
       source_file AS _source_file, ingested_at AS _ingested_at,
       sha256(concat_ws('||', call_id, subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction,
                        technology)) AS _row_hash
FROM raw_calls
