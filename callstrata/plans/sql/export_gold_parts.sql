-- The export holds the same rows in any number of files.
SELECT * FROM $export_gold_csv
