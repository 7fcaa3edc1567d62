-- Valid calls as raw text, with the standard faults and repeats.
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY call_id NULLS FIRST) AS ordinal FROM $silver_calls)
SELECT ordinal, call_id, subscriber_id, if(ordinal % 624 = 2, 'T999', tower_id) AS tower_id,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_ts,
       if(ordinal % 312 = 0, 'NA', if(ordinal % 832 = 3, '-1', duration_int::VARCHAR)) AS duration_seconds,
       if(ordinal % 416 = 1, ' ' || lower(end_cause_clean) || ' ', end_cause_clean) AS end_cause, direction, technology
FROM numbered, (VALUES (1), (2)) AS copies(copy)
WHERE copy = 1 OR ordinal % 208 = 5
