-- Each valid call's two sequence numbers.
SELECT call_id, tower_id, row_number() OVER (ORDER BY call_id NULLS FIRST) AS ordinal,
       row_number() OVER (PARTITION BY tower_id ORDER BY start_time, call_id NULLS FIRST) AS tower_ordinal
FROM $silver_calls
