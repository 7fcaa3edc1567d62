-- The pairs of city and tower on offer.
SELECT DISTINCT city, tower_id FROM $default_scope ORDER BY ALL
