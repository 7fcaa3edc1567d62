-- Call ids with more than one record.
SELECT call_id, count(*) AS copies,
       count(DISTINCT [subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction, technology])
           AS variants,
       count(DISTINCT source_file) AS files, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_calls
GROUP BY call_id
HAVING count(*) > 1
