-- The record that decides each call id.
SELECT *
FROM $feed_records
QUALIFY row_number() OVER (
    PARTITION BY call_id
    ORDER BY _ingested_at, _row_hash, subscriber_id NULLS FIRST, tower_id NULLS FIRST, start_ts NULLS FIRST,
             duration_seconds NULLS FIRST, end_cause NULLS FIRST, direction NULLS FIRST, technology NULLS FIRST,
             _source_file) = 1
