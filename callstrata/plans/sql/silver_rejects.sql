-- One row for each rule that a deciding record breaks.
SELECT call_id, reason
FROM $assessed_records, LATERAL (VALUES
    ('duration_not_numeric', duration_int IS NULL),
    ('duration_out_of_range', duration_int NOT BETWEEN 0 AND 7200),
    ('unknown_tower', NOT tower_known)) AS rules(reason, broken)
WHERE broken
