-- Deciding records with their typed fields and their verdict.
SELECT r.*,
       CASE WHEN regexp_full_match(duration_seconds, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(duration_seconds, '-?[0-9]+') AS INTEGER) END AS duration_int,
       CASE WHEN regexp_full_match(start_ts, '[[:space:]]*\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}[[:space:]]*')
                 AND NOT contains(start_ts, '0000-')
            THEN try_cast(regexp_extract(start_ts, '\d.*\d') AS TIMESTAMP) END AS start_time,
       t.tower_id IS NOT NULL AS tower_known,
       coalesce(tower_known AND start_time IS NOT NULL AND duration_int BETWEEN 0 AND 7200, false) AS is_valid
FROM $first_records r
LEFT JOIN raw_towers t ON t.tower_id = r.tower_id
