-- The numbers between each two that a collector delivered.
WITH numbers AS (
    SELECT translate(regexp_extract(call_id, '(?s)(.+)-', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS collector,
           string_split(call_id, '-')[-1]::BIGINT AS number, first(source_file ORDER BY ingested_at, source_file) AS file
    FROM raw_calls
    WHERE regexp_full_match(call_id, '(?s).+-[0-9]{1,18}')
    GROUP BY ALL)
SELECT collector, lag(number) OVER rising + 1 AS first_missing, number - 1 AS last_missing,
       number - first_missing AS missing_records, lag(file) OVER rising AS file_before, file AS file_after
FROM numbers
WINDOW rising AS (PARTITION BY collector ORDER BY number)
QUALIFY missing_records > 0
