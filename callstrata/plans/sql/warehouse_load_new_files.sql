-- The first good upload of each file name.
SELECT * EXCLUDE (status, upload_id, line_no) FROM $good_staged_rows WHERE status = 'loaded'
