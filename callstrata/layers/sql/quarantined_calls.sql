-- Deciding records that are not valid, with their reasons.
SELECT * EXCLUDE (duration_int, start_time, tower_known, is_valid),
       (SELECT string_agg(reason, ',' ORDER BY reason) FROM $silver_rejects r
        WHERE r.call_id IS NOT DISTINCT FROM a.call_id) AS reasons
FROM $assessed_records a
WHERE NOT is_valid
