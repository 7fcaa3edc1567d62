-- What a load does with each staged file.
WITH files AS (
    SELECT upload_id, file_name, file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz' AS wanted,
           count(line_no) AS data_lines, count(*) FILTER (is_bad) AS bad, min(line_no) FILTER (is_bad) AS first_bad
    FROM (SELECT DISTINCT upload_id, file_name FROM staged_lines)
    LEFT JOIN $staged_fields USING (upload_id, file_name)
    GROUP BY ALL)
SELECT upload_id, file_name,
       CASE WHEN NOT wanted THEN 'ignored'
            WHEN EXISTS (FROM files e WHERE e.file_name = f.file_name AND e.upload_id < f.upload_id AND e.bad = 0)
                THEN 'skipped'
            WHEN bad > 0 THEN 'aborted'
            ELSE 'loaded' END AS status,
       data_lines, CASE WHEN wanted THEN bad END AS bad_lines, CASE WHEN wanted THEN first_bad END AS first_bad_line
FROM files f
