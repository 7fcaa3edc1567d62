-- Each tower-hour from the export, or else from the last good line that has it.
SELECT * EXCLUDE (status, line_no)
FROM (SELECT * FROM $export_gold_csv UNION ALL BY NAME SELECT * FROM $good_staged_rows)
WHERE tower_id IS NOT NULL AND call_date IS NOT NULL AND hour_of_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tower_id, call_date, hour_of_day ORDER BY upload_id DESC NULLS FIRST, line_no DESC) = 1
