-- The valid calls that arrived after their hour had closed.
SELECT * FROM $silver_calls WHERE _ingested_at > date_trunc('hour', start_time) + INTERVAL 4 HOUR
