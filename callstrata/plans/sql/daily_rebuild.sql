-- Gold from landed files, in which empty text is null and all calls share one ingest time.
WITH raw_calls AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, ingested_at)), ''),
           '' AS source_file, TIMESTAMP '2000-01-01' AS ingested_at
    FROM main.raw_calls),
raw_towers AS (SELECT nullif(COLUMNS(*), '') FROM main.raw_towers)
SELECT * FROM ${gold_tower_hour}
