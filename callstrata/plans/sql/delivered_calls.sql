-- The data lines of the delivered call files, in the shape of the call feed.
WITH split AS (
    SELECT *, [nullif(trim(field, '"'), '')
               FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM call_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> '')
SELECT fields[1] AS call_id, fields[2] AS subscriber_id, fields[3] AS tower_id, fields[4] AS start_ts,
       fields[5] AS duration_seconds, fields[6] AS end_cause, fields[7] AS direction, fields[8] AS technology,
       source_file, ingested_at
FROM split
