-- The cities on offer.
SELECT DISTINCT city FROM $default_scope ORDER BY ALL
