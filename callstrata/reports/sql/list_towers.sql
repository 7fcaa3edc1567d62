-- The towers on offer.
SELECT DISTINCT tower_id FROM $default_scope ORDER BY ALL
