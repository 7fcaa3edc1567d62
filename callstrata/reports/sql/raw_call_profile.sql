-- The profile of each call field.
WITH cells AS (
    FROM raw_calls UNPIVOT INCLUDE NULLS (
        value FOR field IN (call_id, subscriber_id, tower_id, start_ts,
                            duration_seconds, end_cause, direction, technology))),
commonest AS (
    SELECT field, value AS top_value, count(*) AS top_rows
    FROM cells WHERE value IS NOT NULL GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) = 1)
SELECT field, count(cells.field) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_rows, max(length(value))::INTEGER AS max_length,
       top_value, top_rows
FROM unnest(['call_id', 'subscriber_id', 'tower_id', 'start_ts',
             'duration_seconds', 'end_cause', 'direction', 'technology']) AS fields(field)
LEFT JOIN cells USING (field)
LEFT JOIN commonest USING (field)
GROUP BY ALL
