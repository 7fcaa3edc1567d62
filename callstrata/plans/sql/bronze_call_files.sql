-- The delivered call files as bronze rows.
WITH raw_calls AS (SELECT * FROM $delivered_calls)
SELECT * FROM ${feed_records}
