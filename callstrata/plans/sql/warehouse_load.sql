-- Every good upload.
SELECT * EXCLUDE (status, upload_id, line_no) FROM $good_staged_rows
