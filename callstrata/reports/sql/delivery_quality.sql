-- The fate of each source file's records.
WITH received AS (SELECT source_file, count(*) AS received FROM raw_calls GROUP BY ALL),
fates AS (
    SELECT _source_file AS source_file, is_valid,
           EXISTS (FROM $silver_rejects r WHERE r.call_id IS NOT DISTINCT FROM a.call_id) AS is_rejected
    FROM $assessed_records a)
SELECT source_file, received, received - count(is_valid) AS repeats, count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (NOT is_valid AND NOT is_rejected) AS bad_start_only
FROM received LEFT JOIN fates USING (source_file)
GROUP BY source_file, received
