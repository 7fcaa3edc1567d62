-- The typed rows of every staged file that has a loadable name and no bad line.
SELECT fields[1] AS tower_id, fields[2] AS site_name, fields[3] AS city, fields[4] AS district,
       try_cast(fields[5] AS INTEGER) AS capacity_channels, try_cast(fields[6] AS DATE) AS call_date,
       try_cast(fields[7] AS INTEGER) AS hour_of_day, try_cast(fields[8] AS BIGINT) AS calls,
       try_cast(fields[9] AS BIGINT) AS dropped_calls, try_cast(fields[10] AS DOUBLE) AS drop_rate,
       try_cast(fields[11] AS BIGINT) AS peak_concurrent, try_cast(fields[12] AS DOUBLE) AS utilisation,
       try_cast(fields[13] AS DOUBLE) AS avg_duration_seconds, status, upload_id, line_no
FROM $staged_fields
JOIN $warehouse_load_report USING (upload_id, file_name)
WHERE bad_lines = 0
